"""Warehouse layers, star schema, reports and analytics as DataFrame functions."""
