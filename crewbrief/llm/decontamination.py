"""Detect benchmark contamination in a corpus using its positional index.

A *window* is any 13 consecutive words of a benchmark item; a shorter, non-empty item is a single window.
A *hit* is a document word that falls inside an occurrence of a window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    greatest,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewbrief.llm.batches import (
    slice_by_size,
    counts_to_offsets,
    broadcast_helper,
    positions_within_groups,
    iter_rows,
)
from crewbrief.llm.columns import text_digest, sanitized_text
from crewbrief.llm.joins import join_with_auto_broadcast
from crewbrief.llm.positional_index import Segment, build_index, get_indexed_documents
from crewbrief.llm.routing import route_items_to_segments
from crewbrief.llm.words import split_words, sliding_windows
from crewbrief.operators.lookups import lookup
from crewbrief.session import stage

_PASSAGE_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "item_id": pa.string(),
        "ordinal": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# Fixed overhead added to each item's size, so that blocks of very short items are also bounded.
_ITEM_OVERHEAD_BYTES = 64
_SPAN_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for window matching, the contamination threshold and block size.

    ``slop`` is the maximum number of extra words allowed within a window match.
    A document is contaminated when at least one in ``words_per_hit`` of its words is a hit.

    Each task holds one block of about ``block_bytes`` of items at a time. A benchmark whose measured size fits
    in one block is broadcast. Otherwise, items are routed only to the segments that contain a window's rarest
    key, so the index is scanned twice regardless of benchmark size. Both strategies give the same results.
    """

    window_words: int = 13
    slop: int = 0
    words_per_hit: int = 20
    block_bytes: int = 2 << 20


def find_contaminated_passages(
    index: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each contiguous word span covered by one item's windows: ``doc_id``, ``item_id``, ``start``, ``end``."""
    passages_df = _search_passages(index, benchmark, settings).join(
        get_indexed_documents(index), ["segment", "ordinal"]
    )
    return passages_df.select("doc_id", "item_id", "start", "end")


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Compute contamination statistics for each document.

    Returns ``doc_id``, ``digest``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated``.

    Null and empty texts have no words, in both the corpus and the benchmark, and a document without hits is
    clean. Texts are never truncated. The threshold is inclusive. Duplicate documents and documents with null
    ids each keep their own row. Items that share an id are listed once; an item with a null id contributes
    hits but is not listed. Only the ``item_id`` and ``text`` columns of ``benchmark`` are used. An empty
    corpus yields an empty result, and an empty benchmark leaves every document clean.
    """
    hits_df = (
        _search_passages(index, benchmark, settings)
        .groupBy("segment", "ordinal")
        .agg(
            _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(hits_df, ["segment", "ordinal"], "left")
        .selectExpr(
            "doc_id",
            "digest",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(n_hit * {settings.words_per_hit} >= n_words, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Index ``docs`` and drop the rows with contaminated text, preserving all columns."""
    contamination_df = compute_contamination(build_index(docs), benchmark, settings)
    contaminated_digests_df = stage(
        contamination_df.where("contaminated").select("digest").distinct()
    )
    keyed_docs_df = docs.select(struct("*").alias("doc"), text_digest().alias("digest"))
    return join_with_auto_broadcast(
        keyed_docs_df, contaminated_digests_df, ["digest"], "left_anti"
    ).select("doc.*")


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_new_words = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    return aggregate(
        sort_array(spans), expr("named_struct('words', 0L, 'end', 0L)"), add_span
    )["words"]


def _search_passages(
    index: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Deduplicate the benchmark items and run a broadcast or routed search, depending on their total size."""
    distinct_items_df = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    n_bytes = (
        octet_length(concat_ws("", "item_id", "text")).cast("long")
        + _ITEM_OVERHEAD_BYTES
    )
    items = stage(
        distinct_items_df.withColumns(
            {"item": monotonically_increasing_id(), "n_bytes": n_bytes}
        )
    )
    fits_one_block = (
        items.agg(F.sum("n_bytes")).first()[0] or 0
    ) <= settings.block_bytes
    return (_search_broadcast if fits_one_block else _search_routed)(
        index, items, settings
    )


def _search_broadcast(
    index: DataFrame, items: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Search every segment against a single broadcast block of items, to avoid shuffling the postings."""
    items_table = items.select("item_id", "text").toArrow()
    get_block = broadcast_helper(
        index.sparkSession,
        _BenchmarkBlock(*(column.combine_chunks() for column in items_table), settings),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(get_block().passages_in, iter_rows(batches))

    return index.mapInArrow(search, from_arrow_schema(_PASSAGE_SCHEMA))


def _search_routed(
    index: DataFrame, items: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Search each segment against its candidate items, split into blocks. Most segments need at most one block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _BenchmarkBlock(*row["items"].values.flatten(), settings).passages_in(row)
            for row in iter_rows(batches)
        )

    routes_df = stage(
        route_items_to_segments(
            index, items, settings.window_words, exact=settings.slop == 0
        )
    )
    routed_items_df = lookup(routes_df, items, ["item"], "inner")
    block_counts_df = stage(
        routed_items_df.groupBy("segment").agg(
            ceil(F.sum("n_bytes") / settings.block_bytes).alias("n_blocks")
        )
    )
    blocks_df = (
        join_with_auto_broadcast(routed_items_df, block_counts_df, ["segment"], "inner")
        .groupBy("segment", pmod(xxhash64("item"), "n_blocks").alias("block"))
        .agg(collect_list(struct("item_id", "text")).alias("items"))
    )
    candidate_segments_df = join_with_auto_broadcast(
        index, block_counts_df, ["segment"], "left_semi"
    )
    return lookup(blocks_df, candidate_segments_df, ["segment"], "inner").mapInArrow(
        search, from_arrow_schema(_PASSAGE_SCHEMA)
    )


class _BenchmarkBlock:
    """A block of benchmark items, split into words once and reused for every segment searched."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, settings: DecontaminationConfig
    ):
        self._item_ids = item_ids
        self._words = split_words(texts)
        self._settings = settings

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct windows, the number of items containing each, and those items' indices ordered by window."""
        item_indices, windows = sliding_windows(
            self._words, self._settings.window_words
        )
        distinct_windows, window_indices = np.unique(
            windows, axis=0, return_inverse=True
        )
        window_indices, item_indices = np.unique(
            np.column_stack([window_indices, item_indices]), axis=0
        ).T
        return distinct_windows, np.bincount(window_indices), item_indices

    def passages_in(self, segment: pa.StructScalar) -> pa.RecordBatch:
        """Return the passages in ``segment`` that match this block's items.

        Each distinct window is searched once, and its spans are then fanned out to every item that contains it.
        """
        windows, item_counts, item_indices = self._windows
        window_spans = item_spans = np.empty((0, 4), np.int64)
        for matches in Segment(segment, self._words.terms).find(
            windows, self._settings.slop
        ):
            window_spans = _merge_spans(
                np.concatenate([window_spans, np.column_stack(matches)])
            )
        repeats = item_counts[window_spans[:, 0]]
        offsets = counts_to_offsets(item_counts)[window_spans[:, 0]]
        for batch_slice in slice_by_size(repeats, _SPAN_BATCH_SIZE):
            exploded_spans = np.repeat(
                window_spans[batch_slice], repeats[batch_slice], axis=0
            )
            exploded_spans[:, 0] = item_indices[
                np.repeat(offsets[batch_slice], repeats[batch_slice])
                + positions_within_groups(repeats[batch_slice])
            ]
            item_spans = _merge_spans(np.concatenate([item_spans, exploded_spans]))
        columns = [
            pa.repeat(segment["segment"], len(item_spans)),
            self._item_ids.take(item_spans[:, 0]),
            *item_spans.T[1:],
        ]
        return pa.record_batch(columns, schema=_PASSAGE_SCHEMA)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item or window, ordinal, start, end) rows, grouped by the first two columns."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    # Offset each (item, document) group past the previous ones so a single running maximum works for all groups.
    group_offsets = counts_to_offsets(np.diff(spans[:, :2], axis=0).any(axis=1)) << 32
    running_max_end = np.maximum.accumulate(spans[:, 3] + group_offsets)
    first_indices = np.flatnonzero(
        spans[:, 2] + group_offsets > np.append(-1, running_max_end[:-1])
    )
    return np.column_stack(
        [spans[first_indices, :3], np.maximum.reduceat(spans[:, 3], first_indices)]
    )
