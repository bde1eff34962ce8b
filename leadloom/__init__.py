"""Engagement analytics and lead matching on Apache Spark."""

__version__ = "0.1.0"
