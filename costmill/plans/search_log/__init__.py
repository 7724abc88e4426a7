"""Batch processing of both search stages and analysis of the search log."""
