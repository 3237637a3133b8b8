"""Preparing a text corpus for training: filter, deduplicate, decontaminate, scan, score and tokenize."""
