"""Reusable operators built from Spark's DataFrame API."""
