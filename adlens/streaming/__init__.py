"""Structured Streaming versions of the reports and profiles."""
