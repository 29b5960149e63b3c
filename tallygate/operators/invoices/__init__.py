"""Supplier invoice operators for processing staged packages, matching lines, reporting and analysis."""
