"""Ingest, clean, publish and analyse a national company register with PySpark.

Importing the package has no side effects: every job takes its Spark session and paths as arguments.
"""
