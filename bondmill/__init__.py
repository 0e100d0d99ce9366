"""Warehouse loading, BI measures and portfolio analytics for savings bonds, on PySpark."""
