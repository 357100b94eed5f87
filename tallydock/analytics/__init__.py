"""Estimates, forecasts and diagnostics for delivery performance."""
