"""Tokenization, detokenization and a compressed file format for token ids."""
