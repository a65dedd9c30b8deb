"""Spark jobs over encyclopedia articles, questions and answers, time-use diaries and corpora."""

from tallyard.errors import InputError

__all__ = ["InputError"]
__version__ = "0.1.0"
