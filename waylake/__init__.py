"""Vehicle-journey telemetry on Spark: from timeline exports to streams, warehouse and dashboard."""

__version__ = "0.1.0"
