"""PySpark jobs for change data capture (CDC), store analytics and data lineage."""

__version__ = "0.1.0"
