"""Algorithms on the related-parts and equivalent-parts graphs.

A graph is a DataFrame with columns ``part1`` and ``part2``. *Edges* store each undirected link
once, smaller key first; *arcs* are directed. Every iteration is materialized, so lineage stays
short and a lost executor costs at most one iteration.
"""
