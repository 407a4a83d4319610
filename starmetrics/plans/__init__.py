"""Metric models and the DataFrame query plans built from them."""
