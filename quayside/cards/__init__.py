"""Fixed-width card files: typed loads, key files and card number handling."""
