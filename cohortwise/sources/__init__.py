"""Readers for input tables, study files and the registry."""
