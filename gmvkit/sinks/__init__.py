"""Writable tables: the versioned GMV fact and kept state tables."""
