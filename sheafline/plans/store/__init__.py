"""Loading, merging and exporting the paper store."""
