"""Preparation of training text for language models: filters, near-duplicate
detection, tokens, scoring, search, archives and mixing, all as Spark jobs."""
