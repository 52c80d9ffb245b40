"""Linear-time byte-level BPE encoding and decoding.

Two tokens are *compatible* if running BPE on their concatenated bytes yields the same two tokens. The BPE
result is the only segmentation of a piece in which all adjacent tokens are compatible. The encoder
therefore skips the merge loop: it greedily takes the longest token that is compatible with the previous
one, and backtracks when there is none.
"""

import base64
import math
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from crewbrief.llm.batches import (
    slice_by_size,
    build_list_array,
    map_texts,
    broadcast_helper,
)
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.pieces import SPLIT_PATTERN, BoundedCache, pre_tokenize

_IDS_PER_SLICE = 1 << 19
_MAX_CACHED_PAIRS = 1 << 20

# One entry per step of merging a token's bytes: (rank of the next merge, first part, last part).
_MergeHistory = list[tuple[float, str, str]]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in the full text, without special tokens.

    Null or empty text yields no ids. When two pairs have the same rank, the leftmost merges first. Time and
    memory are linear in the text length, even for a single long word. All rows are preserved, including
    duplicates, and empty input yields empty output. An existing ``token_ids`` column is replaced; other
    columns pass through.
    """
    get_encoder = broadcast_helper(docs.sparkSession, Encoder(ranks, pattern))
    ids = map_texts(
        lambda texts: get_encoder().encode_all(texts),
        pa.list_(pa.int32()),
        sanitized_text(),
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    return encoded_df.withColumn(
        "decoded", arrow_udf(_build_decoder(ranks), "binary")("token_ids")
    )


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in a single Python worker per task, halving memory usage.

    If ``packed`` is true, ``token_ids`` holds concatenated little-endian 32-bit integers instead of a list.
    """
    get_encoder = broadcast_helper(docs.sparkSession, Encoder(ranks, pattern))
    decode_all = _build_decoder(ranks)
    result_type = pa.struct(
        {
            "token_ids": pa.binary() if packed else pa.list_(pa.int32()),
            "decoded": pa.binary(),
        }
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = get_encoder().encode_all(texts)
        ids = (
            pa.array(
                [
                    id_list.values.to_numpy().astype("<u4").tobytes()
                    for id_list in id_lists
                ]
            )
            if packed
            else id_lists
        )
        return pa.StructArray.from_arrays(
            [ids, decode_all(id_lists)], fields=list(result_type)
        )

    result_df = docs.withColumn(
        "decoded", map_texts(encode_and_decode, result_type, sanitized_text())
    )
    return result_df.withColumns(
        {field.name: col("decoded")[field.name] for field in result_type}
    )


def _build_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        return pc.binary_join(
            build_list_array(tokens.take(valid_ids), _list_lengths(id_lists)), b""
        )

    def decode_all(id_lists: pa.Array) -> pa.Array:
        chunks = [
            decode_slice(id_lists[row_slice])
            for row_slice in slice_by_size(_list_lengths(id_lists), _IDS_PER_SLICE)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return decode_all


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


class _Token:
    """A token stored as a Latin-1 string (one character per byte), with a cache of which tokens may follow it."""

    __slots__ = ("text", "length", "packed_id", "shorter", "may_precede")

    def __init__(self, text: str, rank: int, longest_prefix: "_Token | None"):
        self.text = text
        self.length = len(text)
        self.packed_id = rank.to_bytes(4, "little")
        self.shorter = longest_prefix
        self.may_precede: dict[_Token, bool] = {}


class Encoder:
    """In-process BPE encoder that speeds up as its caches warm."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._packed = BoundedCache(self._pack_piece)
        self._history = BoundedCache(self._merge_history)
        self._start = _Token("", 0, None)
        self._n_pairs = 0

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        pieces_per_text = (
            pre_tokenize(text, self._pattern) for text in texts.to_pylist()
        )
        packed = [
            b"".join(map(self._packed.__getitem__, pieces))
            for pieces in pieces_per_text
        ]
        return build_list_array(
            np.frombuffer(b"".join(packed), "<i4"), [len(ids) // 4 for ids in packed]
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton over the vocabulary. Each token links to its longest proper prefix token."""
        automaton = ahocorasick.Automaton()
        for text in sorted(self._ranks):
            prefixes = (
                automaton.get(text[:end], None) for end in range(len(text) - 1, 0, -1)
            )
            automaton.add_word(
                text,
                _Token(text, self._ranks[text], next(filter(None, prefixes), None)),
            )
        automaton.make_automaton()
        return automaton

    def _pack_piece(self, piece: str) -> bytes:
        """Encode a piece as packed little-endian ids. A piece that is itself a token is never split."""
        piece = piece.encode().decode("latin-1")
        longest_matches = [None] * len(piece)
        for end_index, token in self._automaton.iter(piece):
            longest_matches[end_index + 1 - token.length] = token
        tokens = (
            longest_matches[:1]
            if longest_matches[0].length == len(piece)
            else self._backtrack(longest_matches)
        )
        return b"".join([token.packed_id for token in tokens])

    def _backtrack(self, candidates: list[_Token | None]) -> list[_Token]:
        """Segment a piece by backtracking, trying the longest match at each position first.

        Only one path can reach a given position, so no position is explored twice.
        """
        path = [self._start]
        position = 0
        end = len(candidates)
        while position < end:
            previous, token = path[-1], candidates[position]
            while token:
                compatible = previous.may_precede.get(token)
                if compatible or (compatible is None and self._learn(previous, token)):
                    candidates[position] = token.shorter
                    path.append(token)
                    position += token.length
                    break
                token = token.shorter
            else:
                position -= path.pop().length
        return path[1:]

    def _learn(self, left: _Token, right: _Token) -> bool:
        self._n_pairs += 1
        if self._n_pairs % _MAX_CACHED_PAIRS == 0:
            for token in self._automaton.values():
                token.may_precede.clear()
        history = self._history[right.text]
        compatible = bool(history) and (
            left is self._start or self._stay_apart(self._history[left.text], history)
        )
        left.may_precede[right] = compatible
        return compatible

    def _merge_history(self, token: str) -> _MergeHistory:
        """Return the token's merge history, or an empty list if merging its bytes does not produce the token."""
        parts, history = list(token), []
        while len(parts) > 1:
            rank, i = min(
                (self._ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*history, (math.inf, token, token)]

    def _stay_apart(self, left: _MergeHistory, right: _MergeHistory) -> bool:
        """Replay both histories in rank order and return True if no merge across the boundary takes priority."""
        left_step = right_step = 0
        while left_step < len(left):
            (left_rank, _, tail), (right_rank, head, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1
        return True
