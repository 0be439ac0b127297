"""A sales warehouse on Spark, kept current from database change feeds."""

__version__ = "0.1.0"
