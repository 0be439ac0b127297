"""Shared utilities for the corpus operators: arrays, text batching, sampling and file I/O."""
