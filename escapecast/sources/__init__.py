"""Readers and writers for input tables, files, databases and job output tables."""
