"""Structured Streaming jobs for incoming register files and establishment updates."""
