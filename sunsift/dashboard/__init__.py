"""Datasets and summary metrics for the operator and manager dashboards."""
