"""Readers and writers for input tables, files, databases and published results."""
