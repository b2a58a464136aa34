"""Table definitions for a text corpus."""

from cardsift.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
"""Plain-text documents with their source site or collection."""

PAGES = Table("pages", "page_id bigint, url string, html string")
"""Raw fetched web pages."""

LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
"""Human-annotated binary labels (0 or 1) for a subset of documents."""

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
"""Dense embedding vectors."""

CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
"""Chat conversations, one row per turn."""
