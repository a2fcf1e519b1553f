"""Spark ML models trained on reviews, and their evaluation on held-out data."""
