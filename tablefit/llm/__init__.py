"""Operators for building language-model training data: deduplication, filtering, scoring, mixing and tokenising."""
