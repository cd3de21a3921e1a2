"""Stored results that are updated incrementally as deliveries arrive.

Each load is identified by a caller-supplied name, such as the delivery date. Loads are idempotent
and atomic: a committed load is skipped on rerun, and an interrupted load changes nothing and can
be retried.
"""
