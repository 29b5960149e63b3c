"""Operators for raw JSON change requests and results, and the operation registry used to validate them."""
