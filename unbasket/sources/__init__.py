"""Readers for study source data: line tables, raw files, HTML pages and settings."""
