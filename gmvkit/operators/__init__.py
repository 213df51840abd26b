"""Reusable DataFrame operators: latest versions, top-k, as-of selection."""
