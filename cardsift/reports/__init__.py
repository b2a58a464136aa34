"""Fraud reports on stored transactions. Rows are not deduplicated unless a report says so."""
