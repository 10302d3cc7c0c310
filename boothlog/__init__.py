"""Spark jobs that turn voting-terminal logs into per-vote statistics, checks and reports."""

__version__ = "0.1.0"
