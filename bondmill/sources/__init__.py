"""Readers and writers for tables, delivered files, rate API responses and scratch storage."""
