"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky 2012)."""

from cardsift.llm.neighbours.index import VectorIndex, build_index, measure_recall

__all__ = ["VectorIndex", "build_index", "measure_recall"]
