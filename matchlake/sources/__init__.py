"""Readers for raw data sources: databases, JSON and CSV files, and Parquet exports."""
