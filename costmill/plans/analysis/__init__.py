"""Cost analysis beyond the monthly report."""
