"""Test suite for haulbook."""
