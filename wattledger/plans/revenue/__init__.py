"""Commission reports by account, partner, supplier, seller and period."""
