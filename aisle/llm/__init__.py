"""Operators for preparing training text: filtering, deduplication, search and packing."""
