"""Patient and record IDs: assignment, stability across releases and record linkage."""
