"""Sinks for the summary table, the outbox, exported results and keyed tables."""
