"""Readers and writers for input tables, delivered files, CSV tables and warehouse tables."""
