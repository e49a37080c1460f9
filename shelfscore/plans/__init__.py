"""Reusable query plan patterns: salted joins, distributed ordering and materialized intermediate tables."""
