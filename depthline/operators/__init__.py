"""DataFrame transformations. Operators do not read or write files."""
