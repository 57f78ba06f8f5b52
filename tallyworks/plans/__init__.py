"""Multi-step jobs that modify a warehouse: loads, rebuilds, refreshes and the weekly run."""
