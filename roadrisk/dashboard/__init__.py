"""Data layer for an interactive dashboard: filters, views and precomputed aggregates."""
