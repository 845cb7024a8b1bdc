"""The end-to-end harvest cycle."""
