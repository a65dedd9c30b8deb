"""Sinks for persisting and updating job results."""
