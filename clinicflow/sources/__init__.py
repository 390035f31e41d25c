"""Typed scans of the clinic tables and snapshot writers."""
