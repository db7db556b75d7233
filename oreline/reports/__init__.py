"""Read-only reports computed from the medallion layers."""
