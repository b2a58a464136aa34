"""SimHash near-duplicate detection, using exact search over single-wildcard segment variants."""

from cardsift.llm.simhash.fingerprints import fingerprint_documents
from cardsift.llm.simhash.groups import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)

__all__ = [
    "drop_near_duplicates",
    "fingerprint_documents",
    "link_fingerprints",
    "simhash_components",
]
