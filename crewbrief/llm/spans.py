"""Helpers to format, count and mask text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, size, transform


def listed(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def mask_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """Replace each (kind, start, end) span with ``<KIND>``. Overlapping spans merge into the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
