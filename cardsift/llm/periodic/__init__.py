"""Detect periodic runs (tandem repeats) in text using sparse diagonal matching."""

from cardsift.llm.periodic.runs import collapse_runs, find_runs

__all__ = ["collapse_runs", "find_runs"]
