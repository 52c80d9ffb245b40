"""Vectorised word tokenization for batches of texts, with no per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crewbrief.llm.batches import counts_to_offsets, positions_within_groups

# Lower-cases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Splits on ASCII whitespace only and preserves case.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: ``numbers`` index the distinct ``terms``; ``counts`` are words per text."""

    terms: pa.Array
    numbers: np.ndarray
    counts: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = _NORMALIZATION_TABLE
) -> TokenizedTexts:
    """Normalise the bytes of each text with ``translation_table``, then split on spaces.

    By default, a word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalized = b" ".join([b"", *encoded, b""]).translate(translation_table)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(normalized, np.uint8) != 0x20))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = pa.py_buffer(counts_to_offsets(ends - starts)), pa.py_buffer(
        normalized.translate(None, b" ")
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    counts = np.diff(
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in encoded]))
    )
    return TokenizedTexts(
        words.dictionary.cast(pa.string()), words.indices.to_numpy(), counts
    )


def sliding_windows(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each window of ``size`` words, and the windows as rows of term ids.

    A non-empty text with fewer than ``size`` words gives one window, padded with -1.
    """
    _, term_ids, counts = words
    n_windows = np.maximum(counts - size + 1, counts > 0)
    text_indices = np.repeat(np.arange(len(counts)), n_windows)
    text_offsets = counts_to_offsets(counts)
    positions = (text_offsets[text_indices] + positions_within_groups(n_windows))[
        :, None
    ] + np.arange(size)
    return text_indices, np.where(
        positions < text_offsets[text_indices + 1, None],
        term_ids.take(positions, mode="clip"),
        -1,
    )
