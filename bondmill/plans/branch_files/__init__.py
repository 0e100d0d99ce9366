"""Ingestion and inspection of the many small CSV files that branches send, each with its own header."""
