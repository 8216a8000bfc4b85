"""Structured Streaming jobs that incrementally update tables from records that may arrive out of order."""
