"""Spark ML models trained on the articles, postings and diaries."""
