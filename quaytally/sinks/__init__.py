"""Writers that publish complete outputs and merge batches into stored tables."""
