"""Column expressions that return null for malformed input, whether or not ANSI mode is enabled."""
