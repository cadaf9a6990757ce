"""Readers and writers for input tables, city CSV files, workbooks and maintained tables."""
