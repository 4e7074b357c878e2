"""Structured Streaming jobs. Each job stores its checkpoint and tables in a single folder."""
