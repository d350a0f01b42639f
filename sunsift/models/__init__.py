"""Models fitted to the validated readings."""
