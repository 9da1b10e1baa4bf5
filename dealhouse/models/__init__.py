"""Warehouse models, implemented as DataFrame transformations."""
