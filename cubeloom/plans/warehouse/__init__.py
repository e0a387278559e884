"""Build eight tested, documented SQL tables from the planning system's export."""
