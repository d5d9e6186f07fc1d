"""Job storage: the shared scratch directory and Parquet tables with atomic commits."""
