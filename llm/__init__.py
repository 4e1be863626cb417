"""Operators that clean, deduplicate, score and encode large text corpora on Spark."""
