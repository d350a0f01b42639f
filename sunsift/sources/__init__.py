"""Readers and writers for the table store, workbooks and CSV files."""
