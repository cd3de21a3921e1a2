"""Job entry points that read input paths and write to an output directory.

Every job validates its arguments first, fails if the output directory already exists, and returns
its counters, which are also written to ``_report.json`` in the output. Invalid raw input lines go
to ``_quarantine`` in the output with a rejection reason; with ``strict`` the first one fails the
job instead. Result rows that cannot be represented as TSV are written to an overflow table next to
the text and counted separately as ``<counter>_beside_text``; with ``strict`` they also fail the job.
Every text input can also be supplied as a Parquet table.
"""
