"""Data quality profiles, audits and quarantines that show what a delivery contains and what cleaning drops."""
