"""Streaming jobs.

Each job reads its input tables as file streams, stops once they are drained and returns its result
table. When rerun with the same ``output_dir``, it resumes where it stopped. Results do not depend
on arrival order, duplicates, batch boundaries or restarts, and late data is never dropped.
"""
