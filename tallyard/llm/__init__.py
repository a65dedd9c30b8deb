"""Operators that turn a web corpus into training data for language models.

Inputs are DataFrames of documents (an integer ``doc_id`` and a ``text`` column) or crawled pages.
Unless documented otherwise, null text is treated as empty, text is never truncated, and empty input
produces empty output. Extra columns never affect the result, and are overwritten if they share a
name with an output column.

Nothing else in the library depends on this subpackage.
"""
