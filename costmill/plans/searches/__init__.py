"""Metric searches over the cost view."""
