"""Skew-resistant DataFrame transformations that distribute hot keys across the cluster."""
