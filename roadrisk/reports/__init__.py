"""Statistical reports over all accidents."""
