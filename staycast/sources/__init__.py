"""Data sources: Parquet tables, raw CSV extracts and the CSV-to-Parquet cache."""
