"""The run log and the reports derived from it."""
