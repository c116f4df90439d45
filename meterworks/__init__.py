"""Usage metering, billing export and feed auditing on Apache Spark."""

__version__ = "0.1.0"
