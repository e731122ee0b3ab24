"""Feature engineering, modeling, allocation and backtesting across many market time series on Spark."""

__version__ = "0.1.0"
