"""Revenue reports by time period, dimension and order."""
