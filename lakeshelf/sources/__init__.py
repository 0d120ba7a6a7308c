"""Readers, writers and file listings for raw files."""
