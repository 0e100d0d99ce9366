"""The fully refreshed BI layer: tables, calendar, views and the dashboard measures."""
