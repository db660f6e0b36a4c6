"""Preprocessing, distributed training, scoring and explanation of churn classifiers."""
