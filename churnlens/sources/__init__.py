"""Table schemas, readers, writers and stage locations."""
