"""Storage for published Parquet tables and temporary intermediate tables."""
