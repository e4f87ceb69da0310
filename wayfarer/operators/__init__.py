"""Reusable DataFrame operators: nearest city, session paths, lexicon scoring, validation."""
