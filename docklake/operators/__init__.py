"""Reusable DataFrame transformations: decoding, ordered and spatial joins, graph components, skew handling."""
