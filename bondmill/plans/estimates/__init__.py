"""Sketch-based approximate aggregations that scan once and shuffle only small summaries."""
