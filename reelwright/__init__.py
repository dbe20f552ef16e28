"""Clean, reconcile, load and analyse film data from several sources with Apache Spark."""

__version__ = "0.1.0"
