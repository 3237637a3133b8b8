"""Readers for datasets, folders, record files and databases."""
