"""Warehouse models: staging, the fact table, the three marts and their reports."""
