"""Readers and writers for raw text files, named-column tables, stored tables and scratch data."""
