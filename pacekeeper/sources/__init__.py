"""Readers for input tables and writers for results."""
