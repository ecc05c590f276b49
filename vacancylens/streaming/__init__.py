"""Structured Streaming jobs that incrementally update tables as pages and postings arrive."""
