"""Tests for the corpus operators. All texts, URLs and vectors built here are synthetic."""
