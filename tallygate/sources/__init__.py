"""Data sources: table definitions, the landing zone, archives, invoice layouts and the billing snapshot."""
