"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A *documents* table has an integer ``doc_id`` and a ``text``
column. Operators read no other columns unless documented, so extra columns may have any name.
Spark handles partitioning, joins and counting; numpy processes bounded slices within tasks.

Nothing else in the library depends on this package.
"""
