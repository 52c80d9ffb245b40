"""Test the distributed language models against reference trie and word-count implementations."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crewbrief.llm import ppm, unigram
from crewbrief.llm.likelihood import EventExtractor, _Memo
from crewbrief.llm.queries import language_model_scores


class ReferenceTrie:
    """Reference PPM model that processes bytes sequentially and tracks exclusions in a set."""

    def __init__(self, texts, order, escape_method):
        self.order = order
        self.escapes = escape_method
        self.followers = defaultdict(Counter)
        for text in texts:
            for step in self.steps(text):
                self.learn(*step)

    def learn(self, contexts, byte):
        for context in contexts:
            self.followers[context][byte] += 1
            if self.followers[context][byte] > 1:
                break

    def steps(self, text):
        padded = ppm.START * self.order + (text or "").encode() + ppm.END
        for end in range(self.order, len(padded)):
            yield [
                padded[start:end] for start in range(end - self.order, end + 1)
            ], padded[end]

    def probability(self, contexts, byte):
        method, excluded, escape_prob = self.escapes, set(), 1.0
        for counts in filter(None, map(self.followers.get, contexts)):
            weights = {
                symbol: count - method.discount
                for symbol, count in counts.items()
                if symbol not in excluded
            }
            escape_weight = method.per_context + method.per_distinct_byte * len(counts)
            if byte in weights:
                return (
                    escape_prob
                    * weights[byte]
                    / (sum(weights.values()) + escape_weight)
                )
            escape_prob *= escape_weight / (sum(weights.values()) + escape_weight)
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def bits(self, text):
        return -math.fsum(
            math.log2(self.probability(*step)) for step in self.steps(text)
        )


def make_word_cache(words):
    """Build a cache in which each word's log-probability is its negated index in sorted order."""
    entries = pa.table(
        {
            "event": pa.array(sorted(words), pa.string()),
            "log10_p": -np.arange(float(len(words))),
        }
    )
    return _Memo(EventExtractor(unigram._tokenize, pa.string()), entries)


def test_scoring_memory_does_not_scale_with_cache_size():
    cache = make_word_cache([f"w{i:06}" for i in range(200_000)])
    texts = pa.array(["w000007 other W199999"])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        [scored] = cache.score(texts).to_pylist()
        _, python_peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (scored["n_events"], scored["n_known"], scored["log10_p"]) == (
        4,
        2,
        -200_006,
    )
    assert (
        python_peak_bytes + pa.total_allocated_bytes() - arrow_bytes_before
        < cache.entries.nbytes / 10
    )


@pytest.mark.parametrize("size", range(8))
def test_cache_lookup_matches_exactly_the_cached_words(size):
    words = ["m", "ma", "é", "m\0", "🔧", "\uffee", "a", "0", "mb", "🔧🔧"]
    cached_words = sorted(words[:size])
    scored = make_word_cache(cached_words).score(pa.array(words)).to_pylist()
    expected = [
        (
            (1, -cached_words.index(word), {""})
            if word in cached_words
            else (0, 0, {word, ""})
        )
        for word in words
    ]
    assert [
        (row["n_known"], row["log10_p"], {miss["event"] for miss in row["rare"]})
        for row in scored
    ] == expected
