"""Load raw files into typed tables and quarantine malformed lines."""
