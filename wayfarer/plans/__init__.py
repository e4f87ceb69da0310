"""Batch jobs over the check-in, city, tweet and word-list tables."""
