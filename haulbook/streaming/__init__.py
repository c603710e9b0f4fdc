"""Streaming jobs that incrementally process shipments, charges, tracker rows and files."""
