"""Sales analytics on Spark: build validated tables, reports and forecasts from CRM exports."""

__version__ = "0.1.0"
