"""Food-safety alert loading, reporting and analysis on Apache Spark."""

__version__ = "0.1.0"
