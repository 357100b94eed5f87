"""Data sources and sinks: staging tables, CSV files, the warehouse and shared scratch storage."""
