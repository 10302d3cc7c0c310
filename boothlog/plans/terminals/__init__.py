"""Voting terminal analysis: errors, power, clocks and deployment locations."""
