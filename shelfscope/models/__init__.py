"""Prediction and clustering models, trained and applied on Spark."""
