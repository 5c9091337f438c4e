"""Structured Streaming jobs that incrementally update tables as views, requests and examples arrive."""
