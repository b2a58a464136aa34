"""Readers and writers for landing directories, input tables and Parquet datasets."""
