"""Tests for the corpus operators. All texts, vectors and credentials are synthetic."""
