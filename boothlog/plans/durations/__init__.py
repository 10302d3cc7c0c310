"""Voting and identification durations, computed from the per-vote statistics."""
