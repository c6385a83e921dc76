"""Preparation of text corpora for training language models: extraction,
filters, deduplication, mixing, formatting and encoding as Spark jobs."""
