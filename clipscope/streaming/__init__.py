"""Structured Streaming jobs over landed pages and saved comments."""
