"""Transformations from raw staging data to typed fact and dimension tables."""
