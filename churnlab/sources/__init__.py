"""Reading and writing tables: Parquet files, catalog tables, views, CSV deliveries."""
