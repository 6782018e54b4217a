"""Readers for landed tables, CSV files and lines, JSON, archives and the landing log."""
