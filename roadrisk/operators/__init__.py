"""Domain-independent distributed operators. Each keeps the work per task bounded."""
