"""Delivery-performance warehouse on PySpark: on-time, in-full and OTIF metrics from raw order feeds."""

__version__ = "0.1.0"
