"""Table schemas, feed readers and the Parquet warehouse."""
