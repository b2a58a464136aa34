"""Extract the main text of web pages with a recurrent block labeller."""

from cardsift.llm.markup.extraction import (
    default_labeller,
    extract_main_text,
    train_labeller,
)

__all__ = ["default_labeller", "extract_main_text", "train_labeller"]
