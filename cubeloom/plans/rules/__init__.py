"""Business rules for deriving the cube measures that are not stored in the export."""
