"""Operators for preparing text corpora: extraction, quality, deduplication, decontamination, mixing, archives."""
