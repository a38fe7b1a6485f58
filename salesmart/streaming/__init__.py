"""Structured Streaming loads: order files are enriched and appended as they land."""
