"""Find the positional index segments that may contain an item's windows by joining on rare keys.

A *key* is a hash that a segment must contain if the window occurs in it. Every term in the window gives
a key. A full-length window that must match exactly has a much more selective key, its winnowing *fingerprint*:
the minimum hash over its n-grams of two thirds of the window length. Identical windows have the same fingerprint
and adjacent windows usually share one, so each segment has few of them (Schleimer, Wilkerson and Aiken, 2003).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from crewbrief.llm.batches import iter_rows, slice_text_batches
from crewbrief.llm.joins import join_with_auto_broadcast
from crewbrief.llm.positional_index import reconstruct_segment_words
from crewbrief.llm.words import split_words, sliding_windows
from crewbrief.operators.lookups import lookup
from crewbrief.session import stage

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def route_items_to_segments(
    index: DataFrame, items: DataFrame, window_size: int, exact: bool
) -> DataFrame:
    """Return the (``segment``, ``item``) pairs where the segment contains the rarest key of one of the item's windows.

    ``items`` must have a unique ``item`` and a non-null ``text``. There are no false negatives.
    If ``exact`` is false, matches may have other words in between, so only terms are used as keys.
    """

    def extract_item_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _window_keys(batch[rows], window_size, exact)
                for rows in slice_text_batches(batch["text"])
            )

    def extract_segment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_segment_keys(row, window_size, exact) for row in iter_rows(batches))

    item_keys = stage(
        items.select("item", "text").mapInArrow(
            extract_item_keys, "item long, window long, key long"
        )
    )
    segment_keys = index.mapInArrow(extract_segment_keys, "segment long, key long")
    postings = stage(
        join_with_auto_broadcast(
            segment_keys,
            stage(item_keys.select("key").distinct()),
            ["key"],
            "left_semi",
        )
    )
    # A key missing from every segment gets a null count, which sorts first, so its window matches no segment.
    keys_with_counts = lookup(item_keys, postings.groupBy("key").count(), ["key"])
    rarest_keys = keys_with_counts.groupBy("item", "window").agg(
        F.min(struct("count", "key"))["key"].alias("key")
    )
    candidates = lookup(
        postings, rarest_keys.select("item", "key").distinct(), ["key"], "inner"
    )
    return candidates.select("segment", "item").distinct()


def _window_keys(
    items: pa.RecordBatch, window_size: int, exact: bool
) -> pa.RecordBatch:
    """Return one row per window and key, keeping only the first of an item's consecutive windows with one fingerprint."""
    words = split_words(items["text"])
    hashes, (item_indices, windows) = _hash_terms(words.terms), sliding_windows(
        words, window_size
    )
    has_fingerprint = (windows[:, -1] >= 0) & exact
    full_window_ids = np.flatnonzero(has_fingerprint)
    fingerprints = _window_fingerprints(hashes[windows[full_window_ids]], window_size)[
        :, 0
    ]
    is_first = np.ones(len(full_window_ids), bool)
    is_first[1:] = (np.diff(fingerprints) != 0) | (
        np.diff(item_indices[full_window_ids]) != 0
    )
    term_window_ids, offsets = np.nonzero((windows >= 0) & ~has_fingerprint[:, None])
    window_ids = np.concatenate([full_window_ids[is_first], term_window_ids])
    keys = np.concatenate(
        [fingerprints[is_first], hashes[windows[term_window_ids, offsets]]]
    )
    return pa.record_batch(
        {
            "item": items["item"].take(item_indices[window_ids]),
            "window": window_ids,
            "key": keys.view(np.int64),
        }
    )


def _segment_keys(
    row: pa.StructScalar, window_size: int, exact: bool
) -> pa.RecordBatch:
    terms, term_ids, _ = reconstruct_segment_words(row)
    keys = _hash_terms(terms)
    if exact and len(term_ids) >= window_size:
        keys = np.concatenate([keys, _window_fingerprints(keys[term_ids], window_size)])
    distinct_keys = pa.array(keys.view(np.int64)).unique()
    return pa.record_batch(
        {"segment": pa.repeat(row["segment"], len(distinct_keys)), "key": distinct_keys}
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(terms),
    )


def _window_fingerprints(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the winnowing fingerprint of each window of ``window_size`` words along the last axis."""
    ngram_size = max(1, window_size * 2 // 3)
    ngram_hashes = sliding_window_view(
        hashes, ngram_size, axis=-1
    ) @ _HASH_MULTIPLIER ** np.arange(ngram_size, dtype=np.uint64)
    return sliding_window_view(ngram_hashes, window_size - ngram_size + 1, axis=-1).min(
        axis=-1
    )
