"""Accounting controls on the ledger, budgets and master data."""
