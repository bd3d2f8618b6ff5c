"""Readers and writers for Parquet tables, CSV datasets, databases and the exchange rate feed."""
