"""Readers of landed tables and raw CSV, parsers, and writers of the processed zone and result tables."""
