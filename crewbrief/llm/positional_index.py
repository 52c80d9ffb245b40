"""Build a positional inverted index of a corpus as a table, and run phrase searches against it.

The index is partitioned by document, not by term. A *segment* is one row covering about a megabyte of
consecutive documents, with word positions numbered continuously across them. It stores their distinct
terms and a postings list of positions for each term. As a result, even the most frequent word has a
short list in every segment, no list grows with the corpus, and each segment is built and searched
independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from crewbrief.llm.batches import (
    slice_by_size,
    build_list_array,
    counts_to_offsets,
    positions_within_groups,
    slice_text_batches,
)
from crewbrief.llm.columns import text_digest, sanitized_text
from crewbrief.llm.words import TokenizedTexts, split_words
from crewbrief.session import new_temp_path

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "digest": pa.binary(), "n_words": pa.int64()}
)
# Terms are space-joined and integers are packed as binary, because Spark would process arrays element by element.
_SEGMENT_SCHEMA = pa.schema(
    {
        "documents": pa.list_(_DOCUMENT_TYPE),
        "terms": pa.string(),
        "frequencies": pa.binary(),
        "positions": pa.binary(),
    }
)
_PACKED_DTYPE = np.dtype("<i4")
# Parquet's defaults assume small rows and would buffer hundreds of segments.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 19


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = 1 << 20
) -> DataFrame:
    """Index every word of every text, write the result to a new ``path`` and read it back.

    ``path`` defaults to a temporary directory on shared storage.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _index_segment(batch[rows])
                for rows in slice_text_batches(batch["text"], budget=segment_bytes)
            )

    path = path or new_temp_path(docs.sparkSession, "index")
    input_df = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        sanitized_text().alias("text"),
    )
    index = input_df.mapInArrow(build_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    index.withColumn("segment", monotonically_increasing_id()).write.options(
        **_LARGE_ROW_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _index_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, word_counts = split_words(docs["text"])
    doc_columns = [
        docs["doc_id"],
        docs["digest"].cast(pa.binary()),
        pa.array(word_counts),
    ]
    columns = [
        build_list_array(
            pa.StructArray.from_arrays(doc_columns, fields=list(_DOCUMENT_TYPE)),
            [len(docs)],
        ),
        pc.binary_join(build_list_array(terms, [len(terms)]), " "),
        [np.bincount(term_ids).astype(_PACKED_DTYPE).tobytes()],
        [
            np.sort(_encode_postings(term_ids, np.arange(len(term_ids))))
            .astype(_PACKED_DTYPE)
            .tobytes()
        ],
    ]
    return pa.record_batch(columns, schema=_SEGMENT_SCHEMA)


def _encode_postings(term_ids: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
    """Encode each (term ID, position) pair as one integer that sorts by term, then position."""
    return (term_ids.astype(np.int64) << _POSITION_BITS) + positions


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's location (``segment``, ``ordinal``), ``doc_id``, text ``digest`` and ``n_words``."""
    exploded_df = index.select(
        "segment", posexplode("documents").alias("ordinal", "document")
    )
    return exploded_df.select("segment", "ordinal", "document.*")


def reconstruct_segment_words(row: pa.StructScalar) -> TokenizedTexts:
    """Reconstruct the word sequence of a segment's documents from its postings."""
    frequencies, positions = _unpack_postings(row)
    term_ids = np.empty_like(positions)
    term_ids[positions] = np.repeat(np.arange(len(frequencies)), frequencies)
    word_counts = row["documents"].values.field("n_words").to_numpy()
    return TokenizedTexts(
        pc.split_pattern(row["terms"], " ").values, term_ids, word_counts
    )


def _unpack_postings(row: pa.StructScalar) -> tuple[np.ndarray, ...]:
    return tuple(
        np.frombuffer(row[key].as_buffer(), _PACKED_DTYPE)
        for key in ("frequencies", "positions")
    )


class PhraseMatches(NamedTuple):
    """Matches in one segment, as parallel arrays of phrase index, document ordinal and start and end word offsets."""

    phrases: np.ndarray
    ordinals: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Segment:
    """The postings lists of one index row, restricted to ``vocabulary``. Term IDs are indices into that vocabulary."""

    def __init__(self, row: pa.StructScalar, vocabulary: pa.Array):
        self._first_words = counts_to_offsets(
            row["documents"].values.field("n_words").to_numpy()
        )
        frequencies, positions = _unpack_postings(row)
        vocab_ids = (
            pc.index_in(pc.split_pattern(row["terms"], " ").values, vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        selected = np.flatnonzero(vocab_ids >= 0)
        selected = selected[np.argsort(vocab_ids[selected])]
        term_ids = vocab_ids[selected]
        lengths = frequencies[selected]
        term_positions = positions[
            np.repeat(counts_to_offsets(frequencies)[selected], lengths)
            + positions_within_groups(lengths)
        ]
        self._frequencies = np.bincount(term_ids, lengths, len(vocabulary)).astype(
            np.int64
        )
        self._postings = np.append(
            _encode_postings(np.repeat(term_ids, lengths), term_positions), 1 << 62
        )

    def find(self, phrases: np.ndarray, slop: int = 0) -> Iterator[PhraseMatches]:
        """Yield matches where a phrase's words occur in order, with at most ``slop`` intervening words in total.

        Each phrase is a row of term IDs, padded with -1. Candidate starts are the positions of its
        rarest term minus that term's offset in the phrase. They are then filtered against the other
        terms' postings lists, from rarest to most frequent.
        """
        frequencies = np.where(
            phrases < 0, len(self._postings), self._frequencies[phrases]
        )
        present_ids = np.flatnonzero(frequencies.all(axis=1))
        phrases = phrases[present_ids]
        rarity_order = np.argsort(frequencies[present_ids], axis=1)
        rarest = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        counts = self._frequencies[rarest]
        posting_offsets = np.searchsorted(self._postings, _encode_postings(rarest, 0))
        for batch in slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            anchors = self._postings[
                posting_offsets[phrase_idx] + positions_within_groups(counts[batch])
            ] - _encode_postings(rarest[phrase_idx], 0)
            for shift in range(slop + 1):
                starts = anchors - rarity_order[phrase_idx, 0] - shift
                matched_idx, starts = self._intersect(
                    phrases, rarity_order, phrase_idx, starts, slop
                )
                yield self._in_order(
                    phrases[matched_idx], present_ids[matched_idx], starts, slop
                )

    def _distance_to(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence: very large if none, 0 for padding."""
        search_keys = _encode_postings(term_ids, positions)
        return np.where(
            term_ids < 0,
            0,
            self._postings[np.searchsorted(self._postings, search_keys)] - search_keys,
        )

    def _intersect(
        self,
        phrases: np.ndarray,
        rarity_order: np.ndarray,
        phrase_idx: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_idx = phrase_idx[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in rarity_order.T[1:]:
            within_slop = (
                self._distance_to(
                    phrases[phrase_idx, offsets[phrase_idx]],
                    starts + offsets[phrase_idx],
                )
                <= slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        return phrase_idx, starts

    def _in_order(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> PhraseMatches:
        """Greedily match each phrase's terms in order from its start, keeping matches within the slop and document."""
        ends = starts.copy()
        skipped = np.zeros_like(starts)
        for term_ids in phrases.T:
            gaps = np.minimum(self._distance_to(term_ids, ends), slop + 1)
            skipped += gaps
            ends += gaps + (term_ids >= 0)
        ordinals = np.searchsorted(self._first_words, starts, "right") - 1
        doc_starts = self._first_words[ordinals]
        doc_ends = self._first_words[ordinals + 1]
        valid = (
            (self._distance_to(phrases[:, 0], starts) == 0)
            & (skipped <= slop)
            & (ends <= doc_ends)
        )
        return PhraseMatches(
            phrase_ids[valid],
            ordinals[valid],
            (starts - doc_starts)[valid],
            (ends - doc_starts)[valid],
        )
