"""Batch jobs. Each takes its paths and settings as arguments and writes its output."""
