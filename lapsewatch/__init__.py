"""Churn analytics for subscription services on Apache Spark."""

__version__ = "0.1.0"
