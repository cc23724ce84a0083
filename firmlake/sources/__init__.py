"""Readers and writers for delivery files, layered Parquet tables and shared scratch space."""
