"""Data quality checks and audits for source files, raw rows and derived tables."""
