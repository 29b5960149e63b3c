"""DataFrame-to-DataFrame transformations. Operators do not reference input or output paths."""
