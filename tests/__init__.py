"""Tests for cubeloom."""
