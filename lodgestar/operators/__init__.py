"""Reusable DataFrame operators: keys, fact roll-ups, lookups, sketches, graphs."""
