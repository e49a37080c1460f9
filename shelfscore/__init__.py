"""Book-rating analytics and catalog search on Apache Spark."""

__version__ = "0.1.0"
