"""Tests for the corpus operators. All texts and conversations in these tests are synthetic."""
