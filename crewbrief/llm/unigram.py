"""A smoothed unigram language model, used as a baseline for models that condition on context."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, log10, zeroifnull

from crewbrief.llm.likelihood import EventExtractor, count_events
from crewbrief.llm.words import WHITESPACE_TO_SPACE, TokenizedTexts, split_words

# End-of-text token. It can't collide with a word, because words are never empty.
END = ""


@dataclass(frozen=True)
class WordCounts:
    """A trained unigram model. Texts are split on ASCII whitespace, with A-Z lower-cased and ``END`` appended."""

    events: EventExtractor
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    def log_probabilities(self, events: DataFrame) -> DataFrame:
        """Return log10 probabilities with additive ``smoothing``. All unknown words share one extra vocabulary entry."""
        total = self.n_tokens + self.smoothing * (self.n_distinct + 1)
        log10_p = log10((zeroifnull("count") + self.smoothing) / total).alias("log10_p")
        return events.join(self.counts, "event", "left").select(
            "event", log10_p, isnotnull("count").alias("known")
        )


def train(docs: DataFrame, smoothing: float = 0.1) -> WordCounts:
    """Count the tokens in all texts. A null text contributes only ``END``, and duplicate rows are each counted."""
    extractor = EventExtractor(_tokenize, pa.string())
    counts = count_events(docs, extractor)
    return WordCounts(
        extractor,
        counts,
        *counts.agg(zeroifnull(F.sum("count")), count("*")).first(),
        smoothing
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    terms, term_ids, n_words = split_words(texts, WHITESPACE_TO_SPACE.lower())
    term_ids_with_end = np.insert(term_ids, np.cumsum(n_words), len(terms))
    return TokenizedTexts(
        pa.concat_arrays([terms, pa.array([END])]), term_ids_with_end, n_words + 1
    )
