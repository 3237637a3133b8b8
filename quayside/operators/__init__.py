"""Relational operators that tolerate data skew."""
