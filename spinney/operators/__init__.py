"""Reusable DataFrame operators: numbering, bagging, training, scoring and evaluation."""
