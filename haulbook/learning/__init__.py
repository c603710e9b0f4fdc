"""Deterministic models that help auditors prioritize reviews."""
