"""Preparation of language-model training data: scoring, filtering, deduplication,
decontamination, formatting and tokenisation of text tables."""
