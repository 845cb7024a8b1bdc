"""Approximate aggregations based on mergeable sketches."""
