"""Film catalogue analytics, box-office forecasts and recommendations on Apache Spark."""

__version__ = "0.1.0"
