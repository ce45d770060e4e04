"""Running word counts over a stream of text (update mode: one update per changed word)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.plans.words import word_counts, words_of


def word_count_stream(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts per word, updated as text arrives; the final state equals the batch counts."""
    return word_counts(words_of(texts, text_col))
