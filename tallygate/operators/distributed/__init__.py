"""Joins, window operations and graph traversals that stay parallel under key skew."""
