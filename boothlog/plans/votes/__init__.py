"""Segmentation of logs into votes, and per-vote duration metrics."""
