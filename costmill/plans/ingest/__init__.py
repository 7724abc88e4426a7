"""Ingestion of uploaded files, from initial validation to the month-end close."""
