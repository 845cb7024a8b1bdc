"""Reports on the stored papers."""
