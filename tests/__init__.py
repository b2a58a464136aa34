"""Tests for the cardsift library."""
