"""Next-day direction forecasting for many price series on Spark, with out-of-sample evaluation."""

__version__ = "0.2.0"
