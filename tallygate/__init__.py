"""Invoice reconciliation and change-control auditing on Apache Spark."""

__version__ = "0.1.0"
