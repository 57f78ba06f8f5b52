"""Readers for the input sources: tables, ZIP archives and CSV files."""
