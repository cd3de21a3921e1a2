"""Structured Streaming jobs over Parquet files that arrive in an inbox directory.

Each job keeps its results and checkpoint in a single store and commits each micro-batch as one
load, so a restart neither loses nor duplicates rows. By default a job processes the available data
and exits, which suits scheduled runs. Set ``every`` to a trigger interval, such as ``"1 minute"``,
to keep it running.
"""
