"""Data quality checks on staged data and load outputs."""
