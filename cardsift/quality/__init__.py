"""Data quality reports on missing, malformed, duplicate, outlier and inconsistent values."""
