"""Reusable DataFrame transformations, from version resolution to reporting."""
