"""Readers and writers: export lines, profiles, lookup CSVs, event tables."""
