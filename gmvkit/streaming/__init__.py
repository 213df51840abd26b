"""Structured Streaming variants: purchase state, GMV totals, hourly volume."""
