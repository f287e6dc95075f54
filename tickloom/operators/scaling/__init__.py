"""Utilities for balancing work across tasks: block partitioning of long series, skew joins and Arrow UDFs."""
