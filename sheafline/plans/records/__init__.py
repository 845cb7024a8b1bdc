"""Filtering, validating and transforming harvested records."""
