"""Data sinks: restart-safe tables and verified per-run output directories."""
