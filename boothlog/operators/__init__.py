"""Generic DataFrame operators for event logs, with no election-specific logic."""
