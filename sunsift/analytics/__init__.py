"""Fault and performance analyses over the validated readings."""
