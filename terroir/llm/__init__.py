"""Preparing text for training language models: cleaning, deduplication,
personal data, mixing, tokens, and the URL, page and embedding tools beside
them. Nothing else in the library depends on this subpackage.
"""
