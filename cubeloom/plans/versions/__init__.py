"""Selection, lineage and comparison of the monthly snapshots of the rolling forecast."""
