"""A prefix trie over conversation turns, built with minimal perfect hash tables."""

from cardsift.llm.trie.building import PrefixTrie, build_trie

__all__ = ["PrefixTrie", "build_trie"]
