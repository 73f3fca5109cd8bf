"""DataFrame-to-DataFrame transformations. Operators do not write to tables."""
