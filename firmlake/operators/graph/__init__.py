"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is materialized to a scratch table, which truncates lineage and limits recomputation after executor
loss to one iteration. Neighbours are only aggregated, never collected or paired, so a hub's cost is linear in its degree.
"""
