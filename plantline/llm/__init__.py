"""Preparation of text corpora for language models: filtering, deduplication, mixing, extraction and audits."""
