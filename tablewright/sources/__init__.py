"""Readers and writers for CSV files, Parquet, warehouse tables and relational databases."""
