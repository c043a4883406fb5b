"""Readers and writers: saved tables, lexicons, landed pages, JSON files."""
