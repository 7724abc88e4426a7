"""Question parsing and classification without an external model."""
