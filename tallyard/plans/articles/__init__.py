"""Analysis of language and keyword mentions in encyclopedia articles."""
