"""New-user retention analytics on Spark: predict retention from first-day activity."""

__version__ = "0.1.0"
