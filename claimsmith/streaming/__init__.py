"""Streaming jobs: the fact, state totals, cost trend and landing, fed by arriving files."""
