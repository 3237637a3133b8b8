"""Sinks for named files, numbered part files, file copies and tables."""
