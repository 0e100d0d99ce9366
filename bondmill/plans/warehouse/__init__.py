"""The append-only warehouse: validation, loading, the monthly KPI and contract changes."""
