"""Structured Streaming jobs that update results incrementally.

Each job takes a streaming DataFrame from any source and a ``StreamTarget``, and returns the running
query. Results are written to tables in the target's store and can be read at any time.
"""
