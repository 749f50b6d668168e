"""Feed and warehouse table definitions: schemas, constraints, keys and file layout."""
