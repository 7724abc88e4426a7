"""Generation and validation of the monthly commentary."""
