"""Hierarchy structure and roll-ups."""
