"""Readers and parsers for the input tables, the raw files and the job parameters."""
