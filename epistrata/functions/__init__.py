"""Column-level helpers: strict date parsing, condition-name keys and statistics."""
