"""Prediction by partial matching (PPM): a byte-level language model with its context trie stored in two DataFrames.

Each byte is predicted from the longest context of preceding bytes in which it occurred during training.
Every longer context that was seen without that byte emits an *escape*, and the bytes it would have
predicted are *excluded* from the shorter contexts. After an escape from the empty context, the model falls
back to a uniform distribution over the remaining bytes (Cleary and Witten, 1984; Moffat, 1990).

A trie path is packed into one integer: a leading 1 bit followed by the path's bytes. Dropping the last
byte gives the edge's context, and dropping the first byte as well gives its backoff context.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    log10,
    max_by,
    octet_length,
    shiftright,
    when,
    zeroifnull,
)

from crewbrief.llm.batches import map_texts
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.likelihood import (
    DEFAULT_CACHE_BYTES,
    EventExtractor,
    count_events,
    score_texts,
)
from crewbrief.llm.words import TokenizedTexts
from crewbrief.operators.lookups import lookup, union_all
from crewbrief.session import stage

# A longer context, plus the predicted byte and the leading 1 bit, would overflow a signed 64-bit path.
MAX_ORDER = 6
N_SYMBOLS = 256
# Sentinel bytes that never occur in UTF-8: START pads the initial context, and END is predicted at the end of a text.
START, END = b"\xfe", b"\xff"


@dataclass(frozen=True)
class EscapeMethod:
    """Escape estimator. A byte's weight is its count minus ``discount``; the other fields set the escape weight."""

    discount: float
    per_context: float
    per_distinct_byte: float


METHOD_A = EscapeMethod(discount=0, per_context=1, per_distinct_byte=0)
METHOD_C = EscapeMethod(discount=0, per_context=0, per_distinct_byte=1)
METHOD_D = EscapeMethod(discount=0.5, per_context=0, per_distinct_byte=0.5)


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model. An event is the packed path of ``order`` context bytes and the byte that follows them.

    ``edges`` holds the ``log10_p`` of each ``path``'s last byte given its context. ``contexts`` holds the
    ``log10_escape`` of each ``context``: its escape probability, renormalised for exclusion in the backoff context.
    """

    order: int
    events: EventExtractor
    counts: DataFrame
    edges: DataFrame
    contexts: DataFrame

    def log_probabilities(self, events: DataFrame) -> DataFrame:
        """Return each event's ``log10_p``. It is ``known`` if its longest context predicts it; only the rest back off."""
        top_order_edges = self.edges.where(col("order") == self.order).select(
            col("path").alias("event"), "log10_p"
        )
        joined = events.join(top_order_edges, "event", "left").withColumn(
            "known", isnotnull("log10_p")
        )

        steps = joined.where("NOT known").select(
            "event", explode(lit(list(range(self.order + 1)))).alias("order")
        )
        steps = lookup(
            steps.withColumn("path", _path_suffix("event", "order + 1")),
            self.edges.drop("order"),
            ["path"],
        )
        has_edge = isnotnull("log10_p")
        # The shortest contexts are hot keys, but they almost always have a matching edge and so skip this join.
        escape_steps = lookup(
            steps.where(~has_edge).withColumn("context", _context_path()),
            self.contexts,
            ["context"],
        )
        steps = steps.where(has_edge).unionByName(
            escape_steps, allowMissingColumns=True
        )
        log10_byte = coalesce(
            max_by("log10_p", when(has_edge, col("order"))), lit(-math.log10(N_SYMBOLS))
        )
        log10_escapes = zeroifnull(F.sum(col("log10_escape").cast("decimal(18, 15)")))
        backoff = steps.groupBy("event").agg(
            (log10_byte + log10_escapes).alias("log10_p"), lit(False).alias("known")
        )
        return joined.where("known").unionByName(backoff)


def train(
    docs: DataFrame,
    order: int = 5,
    escape_method: EscapeMethod = METHOD_D,
    normalise: bool = False,
) -> ContextTrie:
    """Train a PPM model by counting every byte of every text in contexts of up to ``order`` bytes.

    A shorter context counts a byte only if it is new to the longer context (update exclusion), so the
    trie matches the one built by processing the texts sequentially, in any order. The trie is never
    pruned. With ``normalise``, ASCII letters are lower-cased and words are joined by a single space.

    Null texts are treated as empty and contribute only the end marker. Duplicate rows are all counted, and
    other columns are ignored. Empty input gives a uniform model. No aggregation groups more than 256 edges.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    extractor = EventExtractor(
        partial(_extract_paths, order=order, normalise=normalise), pa.int64()
    )
    counts = count_events(docs, extractor)
    levels = [
        counts.select(col("event").alias("path"), lit(order).alias("order"), "count")
    ]
    for lower_order in reversed(range(order)):
        by_suffix = levels[-1].groupBy(
            _path_suffix("path", str(lower_order + 1)).alias("path")
        )
        levels.append(by_suffix.count().withColumn("order", lit(lower_order)))

    context_window = Window.partitionBy(_context_path())
    weight = col("count") - escape_method.discount
    escape_weight = escape_method.per_context + escape_method.per_distinct_byte * count(
        "*"
    ).over(context_window)
    total = F.sum(weight).over(context_window) + escape_weight
    edges = stage(
        union_all(levels)
        .withColumns({"p": weight / total, "escape": escape_weight / total})
        .drop("count")
    )

    backoff_edges = edges.where(col("order") < order).selectExpr(
        "path AS shorter", "p AS p_below"
    )
    joined = edges.withColumn("shorter", _path_suffix("path", "order")).join(
        backoff_edges, "shorter", "left"
    )
    excluded_mass = F.sum(coalesce("p_below", lit(1 / N_SYMBOLS)))
    log10_escape = log10(F.max("escape") / (1 - excluded_mass)).alias("log10_escape")
    contexts = stage(joined.groupBy(_context_path().alias("context")).agg(log10_escape))
    return ContextTrie(
        order,
        extractor,
        counts,
        edges.select("path", "order", log10("p").alias("log10_p")),
        contexts,
    )


def compute_code_lengths(
    docs: DataFrame, model: ContextTrie, cache_bytes: int = DEFAULT_CACHE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_symbols`` (bytes plus end marker), code length in ``bits`` and ``bits_per_symbol``.

    Text similar to the training data needs fewer bits. Edge cases are handled as in
    :func:`~crewbrief.llm.likelihood.score_texts`; an empty text costs only its end marker.
    """
    bits = -col("ppm.log10_p") / math.log10(2)
    n_symbols = col("ppm.n_events")
    return score_texts(docs, {"ppm": model}, cache_bytes).select(
        "doc_id",
        n_symbols.alias("n_symbols"),
        bits.alias("bits"),
        (bits / n_symbols).alias("bits_per_symbol"),
    )


def compute_adaptive_code_lengths(
    docs: DataFrame, order: int = 3, escape_method: EscapeMethod = METHOD_D
) -> DataFrame:
    """Return the columns of :func:`compute_code_lengths` using a per-text trie that is updated after each byte.

    This is the size of the text compressed on its own by an arithmetic coder, so repetitive text needs
    few bits and noise needs many, in any language. No training or shuffle is required. Null texts are
    treated as empty and cost 8 bits for the end marker. Rows are coded independently regardless of id,
    identical texts get identical results, other columns are ignored, and empty input gives empty output.
    Long texts are not truncated, and the trie holds one entry per distinct context in the text.
    """
    if order < 0:
        raise ValueError("the order can't be negative")

    def compute_bits(texts: pa.Array) -> list[float]:
        return [
            _adaptive_bits(text, order, escape_method)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    bits = map_texts(compute_bits, pa.float64(), sanitized_text())
    n_symbols = octet_length(sanitized_text()).cast("long") + 1
    code_lengths = docs.select(
        "doc_id", n_symbols.alias("n_symbols"), bits.alias("bits")
    )
    return code_lengths.selectExpr("*", "bits / n_symbols AS bits_per_symbol")


def _adaptive_bits(text: bytes, order: int, escape_method: EscapeMethod) -> float:
    """Return the adaptive PPM code length of ``text`` in bits.

    A context contains every byte seen in its longer contexts, so the last one escaped from gives the full exclusion set.
    """
    padded = START * order + text + END
    counts_by_context = defaultdict(dict)
    bits = 0.0
    for end in range(order, len(padded)):
        byte, excluded, escape_prob = padded[end], (), 1.0
        for start in range(end - order, end + 1):
            if counts := counts_by_context[padded[start:end]]:
                escape_weight = (
                    escape_method.per_context
                    + escape_method.per_distinct_byte * len(counts)
                )
                included_count = sum(counts.values()) - sum(map(counts.get, excluded))
                total = (
                    included_count
                    - escape_method.discount * (len(counts) - len(excluded))
                    + escape_weight
                )
                if byte in counts:
                    bits -= math.log2(
                        escape_prob * (counts[byte] - escape_method.discount) / total
                    )
                    counts[byte] += 1
                    break
                escape_prob = escape_prob * escape_weight / total
                excluded = tuple(counts)
            counts[byte] = 1
        else:
            bits -= math.log2(escape_prob / (N_SYMBOLS - len(excluded)))
    return bits


def _context_path() -> Column:
    return shiftright("path", 8)


def _path_suffix(path_col: str, length_expr: str) -> Column:
    leading_bit = f"shiftleft(1L, 8 * ({length_expr}))"
    return expr(f"{leading_bit} | ({path_col} & ({leading_bit} - 1))")


def _extract_paths(texts: pa.Array, order: int, normalise: bool) -> TokenizedTexts:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    if normalise:
        encoded = [b" ".join(text.lower().split()) for text in encoded]
    padding = START * order
    stream = b"".join([START * 7, padding, (END + padding).join(encoded), END])
    # Zero-copy view of each sliding 8-byte window as a big-endian integer.
    windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=1)
    leading_bit = 1 << 8 * (order + 1)
    paths = (windows & (leading_bit - 1) | leading_bit)[
        np.frombuffer(stream, np.uint8, offset=7) != START[0]
    ]
    dict_array = pa.array(paths).dictionary_encode()
    return TokenizedTexts(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        np.array([len(text) + 1 for text in encoded]),
    )
