"""Analyses of the co-author network."""
