"""Data quality audits of deliveries and the warehouse, and reconciliation between the two."""
