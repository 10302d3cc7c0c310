"""Turnout analysis of logged votes against the registers, official counts and polling hours."""
