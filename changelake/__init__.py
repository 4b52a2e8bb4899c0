"""Build Bronze, Silver and Gold tables from change data capture (CDC) events with PySpark."""

__version__ = "0.1.0"
