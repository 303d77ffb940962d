"""Check-in analytics and venue recommendations on Spark."""

__version__ = "0.1.0"
