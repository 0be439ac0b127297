"""Near-duplicate detection using circulant MinHash."""
