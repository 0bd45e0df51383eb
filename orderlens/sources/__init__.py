"""Reading the raw tables and publishing datasets."""
