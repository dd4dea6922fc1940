"""Operators for preparing text corpora: scoring, filtering, deduplicating, mixing, packing and searching."""
