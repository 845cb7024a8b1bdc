"""Fetch worker jobs: requests, URLs and the retry policy."""
