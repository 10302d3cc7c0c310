"""Metadata logged by terminals: model, round, municipality, zone and section."""
