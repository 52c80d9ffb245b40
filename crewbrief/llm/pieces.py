"""Shared utilities for byte-level BPE tokenizers: vocabulary file paths, pre-tokenization and caching."""

import os
import re
from collections.abc import Callable, Hashable
from pathlib import Path

import regex

# Matches contractions, words, numbers, other symbols and whitespace. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The tokenizer libraries still treat them as other symbols.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_UNICODE_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
)
# The leading range is a fast prefilter, so most characters skip the full character class.
_RECENT_UNICODE_PATTERN = re.compile(
    f"[{_RECENT_UNICODE_CLASS[0]}-{_RECENT_UNICODE_CLASS[-1]}](?<=[{_RECENT_UNICODE_CLASS}])"
)

_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_KEY_LENGTH = 64


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(folder, name)


def pre_tokenize(text: str, pattern: "regex.Pattern") -> list[str]:
    """Split ``text`` into the matches of ``pattern``, which must have no capturing groups."""
    masked, n_masked = _RECENT_UNICODE_PATTERN.subn("\ufffd", text)
    if not n_masked:
        return pattern.findall(text, concurrent=False)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


class BoundedCache(dict):
    """Memoizes ``compute`` by argument. Only short keys are cached, and the cache is cleared when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
