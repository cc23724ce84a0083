"""Models trained on the register and evaluated on held-out data."""
