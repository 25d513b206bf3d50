"""Train, serve and monitor house-price models on Apache Spark."""

__version__ = "0.1.0"
