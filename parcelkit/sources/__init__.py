"""Readers and writers: the four input tables, raw API pages, and published files."""
