"""An n-gram language model that stores its counts in a log-frequency Bloom filter."""

from cardsift.llm.ngrams.scoring import score_documents
from cardsift.llm.ngrams.training import NgramModel, train_model

__all__ = ["NgramModel", "score_documents", "train_model"]
