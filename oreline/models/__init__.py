"""Models trained on sales data before a given cutoff date."""
