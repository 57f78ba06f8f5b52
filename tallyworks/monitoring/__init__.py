"""Health monitoring for the weekly pipeline runs, based on the audit log."""
