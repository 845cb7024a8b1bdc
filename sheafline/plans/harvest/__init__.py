"""The harvest loop: starting, advancing and resuming runs, and the parser worker."""
