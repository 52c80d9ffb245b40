"""Test Lyndon arrays, common extensions and runs against brute-force search over all positions and periods."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewbrief.llm import lyndon

_REPEATED_CHUNKS = st.lists(
    st.tuples(st.lists(st.integers(-2, 2), max_size=5), st.integers(1, 5)), max_size=6
)
REPETITIVE_SEQUENCES = _REPEATED_CHUNKS.map(
    lambda chunks: [symbol for chunk, repeats in chunks for symbol in chunk * repeats]
)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(symbols, min_length, min_repeats):
    """Return (start, length, period) runs sorted by start and period, keeping each span's smallest period."""
    symbol_ids, period_by_span = {}, {}
    encoded = np.array(
        [symbol_ids.setdefault(symbol, len(symbol_ids)) for symbol in symbols]
    )
    for period in range(1, len(encoded) // 2 + 1):
        match_spans = np.flatnonzero(
            np.diff(np.r_[False, encoded[period:] == encoded[:-period], False])
        ).reshape(-1, 2)
        for start, end in match_spans[
            match_spans[:, 1] - match_spans[:, 0] >= period
        ].tolist():
            period_by_span.setdefault((start, end + period - start), period)
    runs = [
        (*span, period)
        for span, period in period_by_span.items()
        if span[1] >= max(min_length, min_repeats * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def expected(doc_id, text, min_words=24, min_repeats=3):
    words = split_words(text)
    runs = reference_runs(words, min_words, min_repeats)
    collapsed = reference_collapse_runs(words, runs)
    return doc_id, len(words), len(words) - len(split_words(collapsed)), runs, collapsed


def assert_all_runs_found(symbols):
    actual = lyndon.runs(np.array(symbols, np.int64)).tolist()
    assert [
        (start, length, period) for start, period, length in actual
    ] == reference_runs(symbols, 2, 2)


@given(REPETITIVE_SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_lyndon_array_equals_distance_to_next_smaller_suffix(symbols):
    positions = range(len(symbols) + 1)
    expected_lengths = [
        next(j for j in positions[i + 1 :] if symbols[j:] < symbols[i:]) - i
        for i in positions[:-1]
    ]
    assert lyndon.lyndon_array(np.array(symbols, np.int64)).tolist() == expected_lengths


@given(REPETITIVE_SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_finds_all_runs_in_repetitive_sequences(symbols):
    assert_all_runs_found(symbols)


def test_finds_all_runs_in_short_binary_fibonacci_and_thue_morse_sequences():
    for symbols in product((0, 1), repeat=10):
        assert_all_runs_found(symbols)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert_all_runs_found(fibonacci)
    assert_all_runs_found([i.bit_count() % 2 for i in range(4096)])
