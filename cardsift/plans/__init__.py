"""Batch jobs that write data: curation, ingestion checks, incremental loads and derived tables."""
