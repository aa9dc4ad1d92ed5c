"""PySpark jobs for location analytics on a social network's event log."""

__version__ = "0.1.0"
