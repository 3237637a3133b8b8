"""Auditing of copy tool calls and their log output."""
