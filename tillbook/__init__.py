"""Retail bookkeeping and analytics on Spark: ingestion, rewards, stock, reports and forecasts."""

__version__ = "0.1.0"
