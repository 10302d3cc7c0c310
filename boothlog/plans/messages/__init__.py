"""Profiling of all log messages, including those the other transformations do not use."""
