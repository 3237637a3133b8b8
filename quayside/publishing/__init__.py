"""Publish landed files and reconcile them against remote storage."""
