"""Readers that turn the raw feeds into typed DataFrames."""
