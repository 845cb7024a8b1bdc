"""Harvest planning."""
