"""Whole jobs: each function takes ``(spark, folder)`` and returns the result DataFrame."""
