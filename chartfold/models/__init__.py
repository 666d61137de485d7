"""Spark ML models trained on the hospital records."""
