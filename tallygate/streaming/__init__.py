"""Streaming jobs. Their results do not depend on batch sizes, arrival order, redelivery or restarts."""
