"""Column functions for parsing and formatting spreadsheet cell values."""
