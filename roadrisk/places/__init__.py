"""Geospatial accident analysis: map layers, hotspot clusters and site statistics."""
