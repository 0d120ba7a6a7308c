"""Versioned Parquet tables and catalog helpers."""
