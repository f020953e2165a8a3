"""Reports on the accounting import: codes, commission splits, order lines and sales orders."""
