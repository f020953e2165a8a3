"""Maintenance reports for the chart of accounts and its aliases."""
