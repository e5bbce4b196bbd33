"""Preparation of large text corpora: deduplication, filtering, scoring, tokens and archives."""
