"""Toxicity scoring with a convolutional network and per-language thresholds."""
