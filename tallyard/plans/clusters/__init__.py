"""Clustering questions by language and high score."""
