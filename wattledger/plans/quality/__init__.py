"""Data quality checks for errors in the exports and silent data loss during import."""
