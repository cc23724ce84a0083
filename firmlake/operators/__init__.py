"""Generic ``DataFrame -> DataFrame`` transformations with no register-specific logic."""
