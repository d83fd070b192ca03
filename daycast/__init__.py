"""Daily space-weather features and multi-horizon storm forecasts on Apache Spark."""
