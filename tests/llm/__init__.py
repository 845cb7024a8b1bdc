"""Tests for the corpus operators. All texts and credentials in them are synthetic."""
