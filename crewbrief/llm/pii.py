"""Detect PII with a semi-Markov conditional random field (CRF).

The model scores whole candidate segments on their word shapes, checksums, word list membership, context
and whether they exactly match a validated pattern. Dynamic programming then decodes the segments and their
kinds jointly. Validated pattern matches also act as hard constraints: they are always reported, and the
model segments the text around them.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from crewbrief.llm import semi_crf
from crewbrief.llm.batches import map_texts
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.pii_examples import generate_annotated_sentences
from crewbrief.llm.pii_features import N_FEATURES, iter_candidate_groups
from crewbrief.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from crewbrief.llm.semi_crf import SemiCrf
from crewbrief.llm.spans import mask_spans

logger = logging.getLogger(__name__)

PII_KINDS = (*PATTERN_KINDS, "person", "address", "iban", "national_id", "birth_date")

_DEFAULT_TRAINING_SENTENCES = 3000


@dataclass(frozen=True)
class PiiTagger(SemiCrf):
    """A trained PII model that scores candidate spans of up to eight tokens.

    By default, candidates must start and end on a token containing an uppercase letter, a digit or an
    at sign. Detecting names in lowercase or in a caseless script requires ``every_span``, which is much slower.
    """

    every_span: bool = False


class PiiSpan(NamedTuple):
    """A detected PII span. ``validated`` is true for a validated pattern match and false for a model prediction."""

    kind: str
    start: int
    end: int
    validated: bool


_PII_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "validated": pa.bool_(),
        }
    )
)


def find_pii(docs: DataFrame, model: PiiTagger | None = None) -> DataFrame:
    """Add a ``pii`` column with each text's :class:`PiiSpan` values, sorted by start and then ``PII_KINDS`` order.

    Null and empty texts have no spans, and run time is linear in text length. Spans never cross a line
    break, and only validated spans of different kinds can overlap. All rows are preserved, including
    duplicates, and empty input gives empty output. Other columns pass through, but an existing ``pii``
    column is overwritten.
    """
    model = model or default_model()
    pii_col = map_texts(
        lambda texts: [tag(text, model) for text in texts.to_pylist()],
        _PII_SPANS_TYPE,
        sanitized_text(),
    )
    return docs.withColumn("pii", pii_col)


def redact_pii(docs: DataFrame, model: PiiTagger | None = None) -> DataFrame:
    """Replace each PII span with ``<KIND>``. Texts without PII, null texts and other columns are unchanged."""
    model = model or default_model()

    def redact(text: str) -> str | None:
        pii_spans = tag(text, model)
        return mask_spans(text, (span[:3] for span in pii_spans)) if pii_spans else None

    redacted = map_texts(
        lambda texts: list(map(redact, texts.to_pylist())),
        pa.string(),
        sanitized_text(),
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def fit(
    annotated: DataFrame, max_rows: int = 20_000, every_span: bool = False
) -> PiiTagger:
    """Train on the ``text`` and ``spans`` (kind, start, end) of up to ``max_rows`` rows, sampled by text hash.

    Spans that have an unknown kind or are not candidate segments are ignored, and their count is logged.
    """
    sample_df = (
        annotated.select(sanitized_text().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_rows)
    )
    rows = (
        (text, [(s.kind, s.start, s.end) for s in spans or () if s])
        for text, spans in sample_df.collect()
    )
    return _train(rows, every_span)


@cache
def default_model() -> PiiTagger:
    """Return a model trained in a few seconds on synthetic sentences. Fit your own annotations for better accuracy."""
    return _train(generate_annotated_sentences(_DEFAULT_TRAINING_SENTENCES))


def tag(text: str, model: PiiTagger) -> list[PiiSpan]:
    pii_spans, vocabulary = [], set(text.split())
    for offset, line in _iter_lines_with_offsets(text):
        pattern_spans = find_pattern_spans(line)
        pii_spans += [
            PiiSpan(kind, offset + start, offset + end, True)
            for kind, start, end in pattern_spans
        ]
        for lattice, spans in iter_candidate_groups(
            line, pattern_spans, model, vocabulary, model.every_span
        ):
            for candidate, label in model.best_entities(lattice):
                pii_spans.append(
                    PiiSpan(
                        PII_KINDS[label - 1],
                        *(offset + spans[candidate]).tolist(),
                        False,
                    )
                )
    validated_ranges = {(span.start, span.end) for span in pii_spans if span.validated}
    pii_spans = [
        span
        for span in pii_spans
        if span.validated or (span.start, span.end) not in validated_ranges
    ]
    return sorted(pii_spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _iter_lines_with_offsets(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        yield offset, line
        offset += len(line) + 1


def _train(
    annotated: Iterable[tuple[str, list[tuple[str, int, int]]]],
    every_span: bool = False,
) -> PiiTagger:
    examples, n_annotations = [], 0
    for text, annotations in annotated:
        n_annotations += len(set(annotations))
        labels = {
            (start, end): PII_KINDS.index(kind) + 1
            for kind, start, end in annotations
            if kind in PII_KINDS
        }
        vocabulary = set(text.split())
        for offset, line in _iter_lines_with_offsets(text):
            for lattice, spans in iter_candidate_groups(
                line, find_pattern_spans(line), None, vocabulary, every_span
            ):
                examples.append((lattice, _build_gold_path(offset + spans, labels)))
    if n_unused := n_annotations - sum(len(path) for _, path in examples):
        logger.info(
            "%d of %d marked spans are of no known kind, overlap or are no candidates",
            n_unused,
            n_annotations,
        )
    crf = semi_crf.fit(examples, N_FEATURES, len(PII_KINDS) + 1)
    return PiiTagger(crf.weights, crf.transitions, every_span)


def _build_gold_path(
    spans: np.ndarray, labels: dict[tuple[int, int], int]
) -> list[tuple[int, int]]:
    """Return (candidate index, label) for each annotated candidate. On overlap, keep the one that ends first."""
    path, prev_end = [], 0
    for candidate, (start, end) in enumerate(spans.tolist()):
        if start >= prev_end and (start, end) in labels:
            path.append((candidate, labels[start, end]))
            prev_end = end
    return path
