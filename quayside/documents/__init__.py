"""Extraction and profiling of document collections."""
