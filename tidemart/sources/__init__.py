"""Readers and writers for input tables, bronze partitions, published tables, databases and text."""
