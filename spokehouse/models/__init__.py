"""Demand forecasting and rider type classification."""
