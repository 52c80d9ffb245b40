"""Helpers for comparing results, ignoring row order."""

from collections import Counter
from xml.etree import ElementTree

import duckdb


def to_row_counts(rows):
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_row_counts(actual)
    expected = to_row_counts(expected)
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def parse_soap_request(text):
    """Validate a SOAP 1.1 request's envelope and return its operation as nested tuples of tags and text."""

    def to_tuple(element):
        return (
            (element.tag, *map(to_tuple, element))
            if len(element)
            else (element.tag, element.text or "")
        )

    envelope, (body, (operation, *fields)) = to_tuple(ElementTree.fromstring(text))
    assert (envelope, body) == tuple(
        f"{{http://schemas.xmlsoap.org/soap/envelope/}}{tag}"
        for tag in ("Envelope", "Body")
    )
    assert operation.startswith("{urn:example:work}")
    return (operation.removeprefix("{urn:example:work}"), *fields)
