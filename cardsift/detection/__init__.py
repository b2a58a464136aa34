"""Fraud signals from card transaction sequences, and evaluation of detection rules."""
