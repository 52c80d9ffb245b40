"""Detect credentials with a single automaton for all rules, so the cost per byte is independent of the rule count."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from crewbrief.llm.automaton import SEPARATOR, compile_patterns
from crewbrief.llm.batches import map_texts, counts_to_offsets
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.spans import mask_spans


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches ``context`` followed by ``secret``. Secrets shorter than ``min_length`` bytes are dropped.

    ``sequel`` is an optional suffix pattern that extends the secret. It adds no states to the search automaton.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    sequel: str = ""


# Values assigned to sensitive names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A private key matches through its END marker, regardless of formatting. A truncated key matches through its
# last header or base64 line. Those lines may be indented and separated by literal or escaped newlines.
_PEM_BOUNDARY_TEMPLATE = r"-----{} [A-Z ]*PRIVATE KEY( BLOCK)?-----"
_PEM_LINES_PATTERN = r"((\r?\n|(\\r)?\\n)[\t ]*((Proc-Type|DEK-Info): [A-Z0-9,-]+|([A-Za-z0-9+/=]|\\/)*))+"
_PEM_BODY_PATTERN = (
    rf"(-?[^-])*{_PEM_BOUNDARY_TEMPLATE.format('END')}|{_PEM_LINES_PATTERN}"
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        _PEM_BOUNDARY_TEMPLATE.format("BEGIN"),
        sequel=_PEM_BODY_PATTERN,
        min_length=42,
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule(
        "bearer", context=r"Bearer\x20+", secret=r"[A-Za-z0-9+/_.=-]+", min_length=24
    ),
    SecretRule("url_login", context="://", secret=r"[A-Za-z0-9_.-]+:[^\s/@]+@"),
)


class SecretSpan(NamedTuple):
    """A match from ``start`` to ``end``. The secret value itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


_SECRET_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
        }
    )
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``: each rule's non-overlapping leftmost-longest matches, as :class:`SecretSpan` structs.

    Spans are sorted by start offset, then by rule order; matches of different rules may overlap.
    Null or empty texts have no matches, and long texts are scanned in full. All rows are preserved,
    including duplicates, and empty input gives empty output. An existing ``secrets`` column is
    overwritten; other columns pass through.
    """
    return docs.withColumn(
        "secrets",
        map_texts(SecretScanner(rules).scan, _SECRET_SPANS_TYPE, sanitized_text()),
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret value with ``<KIND>``. Null texts, texts without secrets and other columns are unchanged."""
    scanner = SecretScanner(rules)

    def redact(texts: pa.Array) -> list[str | None]:
        return [
            (
                mask_spans(
                    text.as_py(),
                    ((span.kind, span.value_start, span.end) for span in secrets),
                )
                if secrets
                else None
            )
            for text, secrets in zip(texts, scanner.scan(texts))
        ]

    return docs.withColumn(
        "text", coalesce(map_texts(redact, pa.string(), sanitized_text()), "text")
    )


class SecretScanner:
    """Finds the match starts of all rules in one backward pass over the bytes, then rescans only the matches."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = tuple(rules)
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._starts = compile_patterns(patterns, search_backwards=True)
        if self._starts.accepts[0].any():
            raise ValueError("A rule must not match the empty text.")
        extended_patterns = [
            f"{pattern}(?:{rule.sequel})?"
            for pattern, rule in zip(patterns, rules, strict=True)
        ]
        self._ends = compile_patterns(
            [*extended_patterns, *(rule.context for rule in rules)]
        )
        self._live = self._ends.can_accept()

    def scan(self, texts: pa.Array) -> list[list[SecretSpan]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        offsets = counts_to_offsets([len(text) + 1 for text in encoded])
        data = np.frombuffer(bytes([SEPARATOR]).join(encoded), np.uint8)
        states = self._starts.states_along(data[::-1])[::-1]
        match_starts = np.flatnonzero(self._starts.accepts.any(axis=1).take(states))
        row_bounds = np.searchsorted(match_starts, offsets)
        spans_by_row = [[] for _ in encoded]
        for row in np.flatnonzero(np.diff(row_bounds)):
            starts = match_starts[row_bounds[row] : row_bounds[row + 1]]
            spans_by_row[row] = self._read(
                encoded[row],
                starts - offsets[row],
                self._starts.accepts[states[starts]],
            )
        return spans_by_row

    def _read(
        self, text: bytes, starts: np.ndarray, rule_mask: np.ndarray
    ) -> list[SecretSpan]:
        matches = []
        for rule_index, rule in enumerate(self._rules):
            end = 0
            for start in starts[rule_mask[:, rule_index]].tolist():
                if start >= end:
                    end = self._longest(rule_index, text, start, len(text))
                    value_start = self._longest(
                        len(self._rules) + rule_index, text, start, end - 1
                    )
                    if end - value_start >= rule.min_length:
                        matches.append((rule.kind, np.array([start, end, value_start])))
        # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
        continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
        secrets = [
            SecretSpan(
                kind, *(offsets - np.searchsorted(continuations, offsets)).tolist()
            )
            for kind, offsets in matches
        ]
        return sorted(secrets, key=lambda secret: secret.start)

    def _longest(self, pattern_index: int, text: bytes, start: int, limit: int) -> int:
        transitions, accepts, live = map(
            memoryview, (self._ends.transitions, self._ends.accepts, self._live)
        )
        state, end = 0, start
        for position in range(start, limit):
            state = transitions[state, text[position]]
            if accepts[state, pattern_index]:
                end = position + 1
            elif not live[state, pattern_index]:
                break
        return end
