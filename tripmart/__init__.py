"""Load, clean, check and analyse taxi trips on Apache Spark."""

__version__ = "0.1.0"
