"""Structured Streaming jobs that incrementally update output tables as raw files arrive.

Each job takes a SparkSession, a data directory and an output directory, processes the files added
since its last run, and returns its table. Data can arrive months late and must still be included,
so no watermarks are used. Low-cardinality aggregates over calendar periods are kept in Spark's
state store. Where the key space is unbounded (calls, hours, moves), the output table is the only
state: each micro-batch overwrites the affected month partitions or appends to a `ChangeLog`.
"""
