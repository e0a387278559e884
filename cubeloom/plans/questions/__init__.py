"""Common cube queries and the additivity rules that keep their aggregations valid."""
