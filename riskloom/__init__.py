"""riskloom: survey-based metabolic risk classification as Spark jobs.

The package turns raw household health survey records into a clean yearly
feature table, trains and compares classifier families with MLlib, keeps a
model registry as append-only tables, validates and scores requests in batch
or as a stream, and reports drift against stored baselines.

Every operator is a function from DataFrames to DataFrames; thresholds and
column names are arguments with the defaults of :mod:`riskloom.preset`.
"""

__all__ = ["preset"]
