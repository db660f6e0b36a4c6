"""Customer churn analytics on Spark: explore, train, score, audit and explain."""

__version__ = "0.1.0"
