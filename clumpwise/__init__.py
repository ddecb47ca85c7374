"""Density-based clustering of large tables on Spark: profile, prepare, cluster and score."""

__version__ = "0.1.0"
