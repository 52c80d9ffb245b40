"""Regex-based detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import regex

# (*SKIP) stops a failed match from being retried later in the same character run, where it would also fail.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)
_PREFILTER_CHARS = "@0123456789"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(extract_digits(value)) <= 15


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    if not any(map(text.__contains__, _PREFILTER_CHARS)):
        return []
    matches = (
        (kind, match)
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])
    ]
