"""Models trained on register data."""
