"""Test the secret-scanning automaton against reference regexes. All credentials are fake and grant no access."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from crewbrief.llm import queries
from crewbrief.llm.automaton import compile_patterns
from crewbrief.llm.secret_scan import RULES, SecretScanner, SecretRule

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES)


def test_scanner_matches_per_rule_reference_regexes(scanner):
    rng = random.Random(0)
    fragments = [
        *"=:'\" \né🔧Kſ",
        "token",
        "TOKEN=",
        "api_key: ",
        "passwd",
        "secret",
        "AKIA",
        "Q" * 8,
        "0a" * 6,
        " " * 300,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_PATTERNS]
        for spans in scanner.scan(pa.array(texts))
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(REFERENCE_PATTERNS)


def test_backward_pass_finds_exact_match_starts():
    patterns = [
        "(a|b)*abb",
        "a{2,4}c?",
        "(?i)B+[^a]",
        "(a*b)*c|ca",
        "a.{3}b",
        r"(ab?)+\d",
    ]
    text = "".join(random.Random(0).choices("aabbcB1\n", k=3000))
    automaton = compile_patterns(patterns, search_backwards=True)
    is_match_start = automaton.accepts[
        automaton.states_along(np.frombuffer(text.encode()[::-1], np.uint8))[::-1]
    ]
    assert is_match_start.T.tolist() == [
        [bool(re.compile(pattern).match(text, i)) for i in range(3000)]
        for pattern in patterns
    ]


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb", plus one dead state for any other character.
    assert [
        len(compile_patterns([pattern]).transitions)
        for pattern in ("(a|b)*abb", "(a*b*)*a(b){2}")
    ] == [5, 5]


def test_rejects_backreferences_and_rules_matching_empty_text():
    with pytest.raises(re.error, match="can't express"):
        compile_patterns([r"(a)\1"])
    with pytest.raises(ValueError, match="empty text"):
        SecretScanner([SecretRule("anything", "a*")])


@pytest.mark.parametrize(
    ("kind", "before", "secret"),
    [
        (
            "private_key",
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        ),
        ("github", "", "ghp_" + "X" * 36),
        ("slack", "", "xoxb-" + "made-up-" * 4),
        ("stripe", "", "sk_live_" + "X" * 24),
        ("google", "", "AIza" + "X" * 35),
        ("jwt", "", "eyJmade.eyJup.signature"),
        ("bearer", "Bearer ", "X" * 30),
        ("url_login", "https://", "kim:mädeup@"),
    ],
)
def test_detects_additional_secret_formats(scanner, kind, before, secret):
    text = f"🔧 see {before}{secret} and so on"
    [[finding]] = scanner.scan(pa.array([text]))
    assert (finding.kind, text[finding.value_start : finding.end]) == (kind, secret)
