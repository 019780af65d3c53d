"""Data quality checks to run on the raw register and the feed before statistics are published."""
