"""DataFrame transformations. See `versions` for their shared design."""
