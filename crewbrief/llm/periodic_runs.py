"""Detect and collapse consecutively repeated word sequences, such as repetition loops in generated text."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from crewbrief.llm import lyndon
from crewbrief.llm.batches import (
    build_list_array,
    map_texts,
    counts_to_offsets,
    slice_text_batches,
)
from crewbrief.llm.columns import sanitized_text, with_struct_fields
from crewbrief.llm.words import WHITESPACE_TO_SPACE, split_words

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)
# Small enough that a slice's working lists fit in the CPU cache during suffix grouping.
_SLICE_BYTES = 1 << 17


def find_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: float = 3
) -> DataFrame:
    """Add ``runs``, ``n_words``, ``n_dropped`` and ``collapsed`` columns for each text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span in
    which words one ``period`` apart are equal, using the smallest such period. It is reported if its
    ``length`` is at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap or nest, and
    all are listed, sorted by ``start`` and then period. ``n_dropped`` counts the words after the first
    period of any run, and ``collapsed`` joins the remaining words with single spaces.

    A null or blank text has no words or runs and collapses to ``''``. All rows are kept, including duplicates,
    and empty input gives empty output. Other columns pass through unless an output column has the same name.
    No shuffle is required. Each text is processed in full, in O(n log n) time and memory for n words.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    search = partial(_search_in_slices, min_words=min_words, min_repeats=min_repeats)
    return with_struct_fields(
        docs, map_texts(search, _RESULT_TYPE, sanitized_text()), _RESULT_TYPE.names
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: float = 3
) -> DataFrame:
    """Replace each text that contains a run with its collapsed form, leaving other texts unchanged."""
    with_runs = find_runs(
        docs.select(struct("*").alias("doc"), "text"), min_words, min_repeats
    )
    text = when(col("n_dropped") > 0, col("collapsed")).otherwise(col("text"))
    return with_runs.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _search_in_slices(
    texts: pa.Array, min_words: int, min_repeats: float
) -> pa.StructArray:
    slices = slice_text_batches(texts, budget=_SLICE_BYTES)
    return pa.concat_arrays(
        [_search_batch(texts[rows], min_words, min_repeats) for rows in slices]
    )


def _search_batch(
    texts: pa.Array, min_words: int, min_repeats: float
) -> pa.StructArray:
    """Search the texts as one sequence, giving each a disjoint symbol range so runs cannot cross text boundaries."""
    vocab, word_ids, n_words = split_words(texts, WHITESPACE_TO_SPACE)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    starts, periods, lengths = lyndon.runs(
        text_indices * len(vocab) + word_ids, min_words, min_repeats
    ).T

    drop_starts, drop_ends = (
        np.bincount(starts + offsets, minlength=len(word_ids) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    n_kept, n_runs = (
        np.bincount(text_indices[selector], minlength=len(texts))
        for selector in (keep_mask, starts)
    )
    runs = pa.StructArray.from_arrays(
        [starts - counts_to_offsets(n_words)[text_indices[starts]], lengths, periods],
        _RUN_TYPE.names,
    )
    collapsed = pc.binary_join(
        build_list_array(vocab.take(word_ids[keep_mask]), n_kept), " "
    )
    return pa.StructArray.from_arrays(
        [n_words, n_words - n_kept, build_list_array(runs, n_runs), collapsed],
        _RESULT_TYPE.names,
    )
