"""Composite jobs: transform, staging, warehouse loads and refreshes."""
