"""Tests for the corpus operators. All texts, names, numbers and keys in these tests are synthetic."""
