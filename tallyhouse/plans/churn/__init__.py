"""Subscriber churn: exploration, hypothesis tests and a classifier."""
