"""Continuously maintained versions of the reports, on Structured Streaming."""
