"""The batch pipeline from delivered files through bronze and silver to the gold marts."""
