"""Readers and writers for raw visit files, stage tables and incremental batch tables."""
