"""Network analysis of companies linked by ownership and shared partners."""
