"""Operators that prepare text corpora for training: tokens, duplicates, quality, privacy."""
