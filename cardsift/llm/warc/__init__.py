"""Web archives (WARC, ISO 28500) as a Spark data source."""

from cardsift.llm.warc.pages import archive_pages, read_archived_pages
from cardsift.llm.warc.source import path_options, read_warc, register

__all__ = [
    "archive_pages",
    "path_options",
    "read_archived_pages",
    "read_warc",
    "register",
]
