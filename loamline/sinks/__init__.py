"""Output sinks for partitioned Parquet stores and the data quality report."""
