"""Exact analyses of the stored portfolio: contracts, customers and trends over time."""
