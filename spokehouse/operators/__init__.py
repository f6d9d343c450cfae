"""Reusable DataFrame operators that Spark does not provide, all designed to handle data skew."""
