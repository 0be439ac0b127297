"""DataFrame transformations. They persist nothing except intermediate results."""
