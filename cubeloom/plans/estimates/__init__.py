"""Low-cost statistics for very large cubes, using mergeable sketches and map-side aggregation."""
