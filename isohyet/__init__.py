"""Analytics for networks of personal weather stations, on Apache Spark."""

__version__ = "0.1.0"
