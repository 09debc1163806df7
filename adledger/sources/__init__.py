"""Input tables, CSV files and Parquet snapshots."""
