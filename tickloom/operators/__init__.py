"""Reusable DataFrame transformations; none of them reads input files."""
