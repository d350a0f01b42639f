"""Read-only data quality reports for files, readings and master data."""
