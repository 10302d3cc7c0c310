"""Data quality checks for deliveries, loaded logs, votes and statistics."""
