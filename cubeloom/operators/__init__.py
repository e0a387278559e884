"""Reusable DataFrame operators that tolerate data skew."""
