"""Synthetic test data and simple, unoptimized reference implementations of the jobs."""
