"""Extract readers and table storage."""
