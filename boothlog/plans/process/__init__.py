"""Voting process analysis: step transitions within a vote and patterns across consecutive votes."""
