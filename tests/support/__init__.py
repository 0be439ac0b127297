"""Test helpers. All generated rows are synthetic."""
