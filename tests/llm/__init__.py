"""Tests for the corpus operators. All texts and vectors built by these tests are synthetic."""
