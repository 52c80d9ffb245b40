"""Count the tokens in each text without materialising token ids."""

import json
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crewbrief.llm.batches import map_texts, broadcast_helper
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.pieces import SPLIT_PATTERN, BoundedCache, pre_tokenize

# Tokenizer files store these bytes as is and map all other bytes to characters starting at U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_TO_LATIN_1 = dict(enumerate(sorted(set(range(256)) - _VISIBLE_BYTES), 0x100))
# Unsupported tokenizer options that would change the token count.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class TokenCounter:
    """Counts tokens by applying BPE ``merges``, given in rank order. Symbols are Latin-1 strings, one character per byte."""

    def __init__(
        self, merges: Sequence[tuple[str, str]], added_tokens: Sequence[str] = ()
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = (
            regex.compile("|".join(map(regex.escape, longest_first)))
            if added_tokens
            else None
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._counts = BoundedCache(self._count_piece)

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Read a plain byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in _MODEL_OPTIONS)
            or any(
                token.get(option)
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (left.translate(_TO_LATIN_1), right.translate(_TO_LATIN_1))
            for left, right in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def count(self, text: str) -> int:
        parts = self._added.split(text) if self._added else [text]
        part_counts = (
            sum(map(self._counts.__getitem__, pre_tokenize(part, self._pattern)))
            for part in parts
        )
        return sum(part_counts) + len(parts) - 1

    def _count_piece(self, piece: str) -> int:
        """Count tokens as bytes minus merges, using a linked list of symbols and a heap of adjacent pair ranks."""
        get_rank = self._ranks.get
        # Empty symbols never merge. They serve as sentinels at both ends and as tombstones for merged symbols.
        symbols = ["", *piece.encode().decode("latin-1"), ""]
        prev_indices = list(range(-1, len(symbols) - 1))
        next_indices = list(range(1, len(symbols) + 1))
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_indices[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            n_merges += 1
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            previous = prev_indices[left]
            following = next_indices[right]
            next_indices[left], prev_indices[following] = following, left
            if (rank := get_rank((symbols[previous], merged))) is not None:
                heappush(heap, (rank, previous))
            if (rank := get_rank((merged, symbols[following]))) is not None:
                heappush(heap, (rank, left))
        return len(symbols) - 2 - n_merges


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text. A special token that appears in the text counts as one.

    Null or empty texts count as 0, and a word of n bytes takes O(n log n) time. Pairs of equal rank
    merge left to right. All rows are preserved, including duplicates, and empty input gives empty output.
    An existing ``n_tokens`` column is overwritten; other columns pass through.
    """
    get_counter = broadcast_helper(docs.sparkSession, counter)
    counts = map_texts(
        lambda texts: list(map(get_counter().count, texts.to_pylist())),
        pa.int64(),
        sanitized_text(),
    )
    return docs.withColumn("n_tokens", counts)
