"""Paginated accident search by month, district, severity and hour."""
