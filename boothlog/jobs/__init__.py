"""Batch jobs. Each takes input and output directories and is safe to rerun if interrupted."""
