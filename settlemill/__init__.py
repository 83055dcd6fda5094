"""Load, reconcile and analyse social-security settlement feeds on Apache Spark."""

__version__ = "0.1.0"
