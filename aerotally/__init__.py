"""PySpark jobs that turn flight orders and flight searches into dashboard metrics."""

__version__ = "0.1.0"
