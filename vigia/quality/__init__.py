"""Data quality checks on the source tables, and metrics of their impact on the fraud reports."""
