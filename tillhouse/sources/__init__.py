"""I/O for CSV deliveries, Parquet tables, scratch space and the warehouse."""
