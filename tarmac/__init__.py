"""Flight-operations analytics on Spark: Bronze, Silver and Gold tables with quality gates."""

__version__ = "0.1.0"
