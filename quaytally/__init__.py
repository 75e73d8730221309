"""Reconcile shipping schedules with official fertilizer imports and forecast imports with Spark."""

__version__ = "0.1.0"
