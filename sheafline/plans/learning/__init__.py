"""Models trained on the catalogue and the fetch log."""
