"""Exact Jaccard similarity join on word shingles, using pivot-based metric space partitioning."""

from cardsift.llm.jaccard.join import (
    drop_near_duplicates,
    link_counts,
    similar_pairs,
    similarity_components,
)

__all__ = [
    "drop_near_duplicates",
    "link_counts",
    "similar_pairs",
    "similarity_components",
]
