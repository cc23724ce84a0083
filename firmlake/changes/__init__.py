"""Incrementally update stored tables from batches of establishment changes between full extracts."""
