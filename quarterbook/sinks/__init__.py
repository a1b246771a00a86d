"""Sinks: delimited text, period folders, ZIP archives and typed tables."""
