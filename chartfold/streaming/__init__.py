"""Structured Streaming jobs that keep stored datasets up to date between migrations."""
