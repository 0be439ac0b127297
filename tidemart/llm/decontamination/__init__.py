"""Detect benchmark items in a corpus, including variants with different numbers, names or units."""
