"""Structured Streaming jobs fed by monthly files and API pages as they land."""
