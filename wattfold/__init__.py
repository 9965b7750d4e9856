"""Power-grid, weather and smart-meter analytics on Apache Spark."""

__version__ = "0.1.0"
