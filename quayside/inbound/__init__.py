"""Ingestion of files from the landing folder: validation, loading, archive extraction and decryption."""
