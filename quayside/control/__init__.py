"""Control file generation and reconciliation against data files."""
