"""Tests for the corpus operators. All texts, pages, addresses and vectors defined here are synthetic."""
