"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library depends on this subpackage.
"""
