"""Progress tracking for chains and runs."""
