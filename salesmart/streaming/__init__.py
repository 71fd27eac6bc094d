"""Structured Streaming forms of ingestion, upkeep and reports."""
