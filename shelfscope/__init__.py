"""Spark analytics for a product catalog and its reviews."""
