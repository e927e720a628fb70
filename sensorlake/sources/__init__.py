"""Readers and writers for input tables, file directories, message topics and stored tables."""
