"""Manufacturing cost and budget-variance analytics on Spark."""

__version__ = "0.1.0"
