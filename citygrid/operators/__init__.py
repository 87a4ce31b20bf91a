"""Reusable DataFrame operators: aggregation, roll-ups, alignment, statistics, versions, as-of and nearest-place joins."""
