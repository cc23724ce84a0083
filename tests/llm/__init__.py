"""Tests of the operators that prepare training text."""
