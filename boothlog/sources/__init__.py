"""Readers and writers for raw files, input tables, datasets and incrementally updated tables."""
