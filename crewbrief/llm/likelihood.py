"""Count events in a corpus and sum their log-probabilities per text, for models of any size.

A model represents a text as a sequence of *events*, such as words, and stores their statistics in tables
that grow with the corpus. The most frequent events are looked up in a size-bounded cache broadcast to
every task. Only the remaining events are joined to the tables, so hot keys are never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    rint,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewbrief.llm.batches import build_list_array, map_texts, slice_text_batches
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.words import TokenizedTexts
from crewbrief.operators.lookups import lookup
from crewbrief.session import run_in_parallel, stage

DEFAULT_CACHE_BYTES = 24 << 20
# Size of a cache entry, excluding the event itself.
_CACHE_ENTRY_BYTES = 16
# A task aggregates its buffered counts above this size, and flushes them if they still exceed half of it.
_MAX_BUFFER_BYTES = 24 << 20
# Log-probabilities are rounded to multiples of this, so sums down to -500,000 are exact and order-independent.
_LOG_PROB_QUANTUM = 2.0**-34


class EventExtractor(NamedTuple):
    """A ``split`` function that extracts at least one event from each text, and the events' Arrow ``type``."""

    split: Callable[[pa.Array], TokenizedTexts]
    type: pa.DataType


class LikelihoodModel(Protocol):
    events: EventExtractor
    # Materialized table with the ``count`` of each ``event`` in the training texts.
    counts: DataFrame

    def log_probabilities(self, events: DataFrame) -> DataFrame:
        """Return each distinct event with its ``log10_p`` and a ``known`` flag for events seen in training."""


def count_events(docs: DataFrame, events: EventExtractor) -> DataFrame:
    """Materialize the ``count`` of each ``event`` across all texts, pre-aggregating in each task before the shuffle."""
    schema = pa.schema({"event": events.type, "count": pa.int64()})

    def aggregate_counts(counts: pa.Table) -> pa.Table:
        # Grouping allocates several times its input size, and Arrow retains freed memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        sums = counts.group_by("event", use_threads=False).aggregate([("count", "sum")])
        pa.default_memory_pool().release_unused()
        return pa.table([sums["event"], sums["count_sum"]], schema=schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = schema.empty_table()
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_text_batches(batch["text"])
        ):
            vocab, event_ids, _ = events.split(texts)
            buffer = pa.concat_tables(
                [buffer, pa.table([vocab, np.bincount(event_ids)], schema=schema)]
            )
            if (
                buffer.nbytes > _MAX_BUFFER_BYTES
                and (buffer := aggregate_counts(buffer)).nbytes > _MAX_BUFFER_BYTES // 2
            ):
                yield from buffer.to_batches(1 << 16)
                buffer = schema.empty_table()
        yield from aggregate_counts(buffer).to_batches(1 << 16)

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, from_arrow_schema(schema)
    )
    return stage(partial_counts.groupBy("event").agg(F.sum("count").alias("count")))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, LikelihoodModel],
    cache_bytes: int = DEFAULT_CACHE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and a struct of ``n_events``, ``n_known`` and ``log10_p`` named after each model.

    Texts are read once for all models and never shuffled. ``cache_bytes`` limits each model's cache size
    on a worker and does not affect results. Null texts are treated as empty. Rows with a null or duplicate
    id are scored independently, identical texts get identical scores, other columns are ignored, and empty
    input gives empty output. Long texts are not truncated and use memory proportional to their length.
    """
    spark = docs.sparkSession
    caches = run_in_parallel(
        spark, (partial(_Memo.of, model, cache_bytes) for model in models.values())
    )
    result_type = pa.struct(
        {name: cache.result_type for name, cache in zip(models, caches, strict=True)}
    )
    # Broadcast only the Arrow tables, so workers do not also hold a pickled copy.
    extractors = [cache.events for cache in caches]
    entries = spark.sparkContext.broadcast([cache.entries for cache in caches])

    def score_from_caches(texts: pa.Array) -> pa.StructArray:
        local_caches = map(_Memo, extractors, entries.value)
        return pa.StructArray.from_arrays(
            [cache.score(texts) for cache in local_caches], result_type.names
        )

    partial_scores = docs.select(
        "doc_id",
        map_texts(score_from_caches, result_type, sanitized_text()).alias("by_memos"),
    )
    partial_scores = stage(
        partial_scores.select(
            "doc_id", "by_memos.*", monotonically_increasing_id().alias("_row")
        )
    )
    scores = partial_scores.select(
        "_row", "doc_id", *(col(name).dropFields("rare").alias(name) for name in models)
    )
    for name, model in models.items():
        rare_events = partial_scores.select("_row", inline(col(name)["rare"]))
        rare_scores = lookup(
            rare_events,
            _quantized_log_probabilities(model, rare_events.select("event").distinct()),
            ["event"],
        )
        metrics = {"n_known": col("known").cast("long"), "log10_p": col("log10_p")}
        rare_sums = struct(
            *(
                F.sum(col("times") * metric).alias(field)
                for field, metric in metrics.items()
            )
        )
        totals = (
            (col(name)[field] + zeroifnull(col("_rest")[field])).alias(field)
            for field in metrics
        )
        # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast one row per document.
        scores = scores.join(
            rare_scores.groupBy("_row").agg(rare_sums.alias("_rest")).hint("merge"),
            "_row",
            "left",
        )
        scores = scores.withColumn(
            name, struct(col(name)["n_events"].alias("n_events"), *totals)
        ).drop("_rest")
    return scores.drop("_row")


def _quantized_log_probabilities(
    model: LikelihoodModel, events: DataFrame
) -> DataFrame:
    return model.log_probabilities(events).withColumn(
        "log10_p", rint(col("log10_p") / _LOG_PROB_QUANTUM) * _LOG_PROB_QUANTUM
    )


class _Memo:
    """Cache of log-probabilities for a model's most frequent events, sorted by event so no index is needed."""

    def __init__(self, events: EventExtractor, entries: pa.Table):
        self.events, self.entries = events, entries
        sum_fields = {
            "n_events": pa.int64(),
            "n_known": pa.int64(),
            "log10_p": pa.float64(),
        }
        self.result_type = pa.struct(
            sum_fields
            | {"rare": pa.list_(pa.struct({"event": events.type, "times": pa.int64()}))}
        )

    @classmethod
    def of(cls, model: LikelihoodModel, cache_bytes: int) -> "_Memo":
        """Group events into at most 256 frequency bins and cache whole bins, most frequent first, while they fit."""
        frequency_bin = floor(4 * log2("count"))
        event_bytes = (
            octet_length("event") if pa.types.is_string(model.events.type) else lit(8)
        )
        cached_bins, total_bytes = [], 0
        for bin_id, size in sorted(
            model.counts.groupBy(frequency_bin)
            .agg(F.sum(event_bytes + _CACHE_ENTRY_BYTES))
            .collect()
        )[::-1]:
            if (total_bytes := total_bytes + size) <= cache_bytes:
                cached_bins.append(bin_id)
        entries = _quantized_log_probabilities(
            model, model.counts.where(frequency_bin.isin(cached_bins)).select("event")
        )
        return cls(
            model.events,
            entries.select("event", "log10_p")
            .toArrow()
            .sort_by("event")
            .combine_chunks(),
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's sums over cached events, plus its cache misses (``rare``) and their counts (``times``)."""
        vocab, event_ids, n_events = self.events.split(texts)
        cache_indices = _lookup_indices(self.entries["event"], vocab)
        log10_p = np.zeros(len(vocab))
        end_offsets = np.cumsum(n_events)
        log10_p[cache_indices >= 0] = self.entries["log10_p"].take(
            cache_indices[cache_indices >= 0]
        )

        misses = np.flatnonzero((cache_indices < 0)[event_ids])
        text_indices = np.searchsorted(end_offsets, misses, "right")
        pair_keys, counts = np.unique(
            text_indices * len(vocab) + event_ids[misses], return_counts=True
        )
        rare_events = pa.StructArray.from_arrays(
            [vocab.take(pair_keys % len(vocab)), counts], ["event", "times"]
        )
        fields = [
            n_events,
            n_events - np.bincount(text_indices, minlength=len(texts)),
            np.add.reduceat(log10_p[event_ids], end_offsets - n_events),
            build_list_array(
                rare_events, np.bincount(pair_keys // len(vocab), minlength=len(texts))
            ),
        ]
        return pa.StructArray.from_arrays(fields, self.result_type.names)


def _lookup_indices(ordered: pa.ChunkedArray, events: pa.Array) -> np.ndarray:
    """Return each event's index in ``ordered``, or -1 if absent. Events are searched in sorted order for speed."""
    indices = np.full(len(events), -1)
    if len(ordered):
        search = (
            _binary_search_numeric
            if pa.types.is_integer(events.type)
            else _binary_search_arrow
        )
        sort_order, candidates = search(ordered, events)
        indices[sort_order] = np.where(
            pc.equal(ordered.take(candidates), events.take(sort_order)).to_numpy(),
            candidates,
            -1,
        )
    return indices


def _binary_search_numeric(
    ordered: pa.ChunkedArray, events: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``events`` and, in that order, each event's only candidate index in ``ordered``."""
    sort_order = np.argsort(events.to_numpy())
    return sort_order, np.searchsorted(
        ordered.to_numpy()[:-1], events.to_numpy()[sort_order]
    )


def _binary_search_arrow(
    ordered: pa.ChunkedArray, events: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorized equivalent of ``_binary_search_numeric`` for types NumPy would store as objects, such as strings."""
    sort_order = pc.sort_indices(events).to_numpy()
    targets = events.take(sort_order)
    candidates = np.zeros(len(events), np.int64)
    span = len(ordered)
    while half := span // 2:
        candidates += (
            half * pc.less_equal(ordered[half:].take(candidates), targets).to_numpy()
        )
        span -= half
    return sort_order, candidates
