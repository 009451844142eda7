"""Persisted tables that are updated with each load."""
