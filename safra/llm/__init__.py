"""Preparation of text for language-model training: scans, filters, deduplication, packing and token files."""
