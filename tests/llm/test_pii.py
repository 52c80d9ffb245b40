"""Test that PII is detected with exact span boundaries. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from crewbrief.llm import pii, queries
from crewbrief.llm.license_templates import TEMPLATES
from crewbrief.llm.pii_examples import generate_annotated_sentences
from crewbrief.llm.pii_features import iter_candidate_groups
from crewbrief.llm.semi_crf import Lattice, SemiCrf


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def values(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in pii.tag(text, pii.default_model())
    ]


def test_validated_spans_match_reference_regexes_and_model_spans_do_not_overlap():
    rng, n_findings = random.Random(0), 0
    fragments = [
        *"aé🔧@.-+_ (\n",
        "a@b.c",
        "1",
        "007",
        "256",
        "1.2",
        ".3.4",
        "+1 ",
        "555-0100",
        "4111 1111 1111 1111",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        findings = pii.tag(text, pii.default_model())
        assert [
            finding[:3] for finding in findings if finding.validated
        ] == reference_spans(text)
        for model_span in (finding for finding in findings if not finding.validated):
            assert (
                sum(
                    other.start < model_span.end and model_span.start < other.end
                    for other in findings
                )
                == 1
            )
        n_findings += len(findings)
    assert n_findings > 1000


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "We met Dr. Zorblat and Maria Quenti there.",
            [("person", "Zorblat"), ("person", "Maria Quenti")],
        ),
        ("It went to 42 Fernhollow Road, or so.", [("address", "42 Fernhollow Road")]),
        ("Sie wohnt in der Birkenweg 7 bei uns.", [("address", "Birkenweg 7")]),
        ("Please call 555-0134 about order 555-0134.", [("phone", "555-0134")]),
        ("Try (202) 555-0175 today", [("phone", "(202) 555-0175")]),
        (
            "write to kim [at] example [dot] org soon",
            [("email", "kim [at] example [dot] org")],
        ),
        (
            "pay to DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "She was born on 1984-03-12 and it shipped on 2021-03-12.",
            [("birth_date", "1984-03-12")],
        ),
        ("In 1999 the 12 Apples cost 3.50 each, see Chapter 4 of version 1.2.3.", []),
    ],
)
def test_model_detects_pii_not_covered_by_validated_patterns(text, expected):
    assert values(text) == expected


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Dear Kevin Walsh", ["Kevin Walsh"]),
        (
            "It rained. Kevin Walsh said so.\nYuki Tanaka",
            ["Kevin Walsh", "Yuki Tanaka"],
        ),
        ("A first line.\nIt was written by Yuki Tanaka last year.", ["Yuki Tanaka"]),
        (
            "Yesterday Chidi Okafor met Łukasz Żak there.",
            ["Chidi Okafor", "Łukasz Żak"],
        ),
        (
            "we asked Siobhan O'Brien and Jean-Luc McAllister",
            ["Siobhan O'Brien", "Jean-Luc McAllister"],
        ),
        (
            "signed by Femke van der Berg and Dwight K. Orlo",
            ["Femke van der Berg", "Dwight K. Orlo"],
        ),
        ("Hello Kevin, the Zorblat Foundation has moved. Nobody knows why.", ["Kevin"]),
    ],
)
def test_detects_out_of_vocabulary_names(text, names):
    assert values(text) == [("person", name) for name in names]


def test_fitted_model_generalizes_to_out_of_vocabulary_names(spark, caplog):
    caplog.set_level("INFO", pii.__name__)
    rows = [
        (f"ask {name} about it", [("person", 4, 15)])
        for name in ("Kevin Walsh", "Yuki Tanaka")
    ] * 20
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    model = pii.fit(
        spark.createDataFrame([*rows, ("half a word", [("person", 0, 2)])], schema)
    )
    assert pii.tag("ask Chidi Okafor then", model) == [("person", 4, 16, False)]
    assert "1 of 41 marked spans" in caplog.text


def test_candidate_pruning_preserves_best_path():
    model = pii.default_model()

    def decode_entities(groups):
        return [
            (*spans[i], label)
            for lattice, spans in groups
            for i, label in model.best_entities(lattice)
        ]

    for text, _ in generate_annotated_sentences(500, seed=7):
        assert decode_entities(
            iter_candidate_groups(text, [], model)
        ) == decode_entities(iter_candidate_groups(text, []))


def test_unseen_sentences_are_tagged_accurately():
    annotated, predicted = set(), set()
    for sentence_id, (text, spans) in enumerate(
        generate_annotated_sentences(1000, seed=99)
    ):
        annotated |= {(sentence_id, *span) for span in spans}
        predicted |= {
            (sentence_id, *finding[:3])
            for finding in pii.tag(text, pii.default_model())
        }
    assert len(annotated & predicted) >= 0.95 * max(len(annotated), len(predicted))


@pytest.mark.parametrize(
    ("file", "recall", "precision"),
    [("marked_names.txt", 0.95, 0.85), ("marked_news.txt", 0.85, 0.75)],
)
def test_distinguishes_names_from_terms_places_and_headings_in_annotated_prose(
    file, recall, precision
):
    # The texts and the people in them are fictional. Names are annotated by hand with square brackets.
    annotated_text = Path(__file__).with_name(file).read_text("utf-8")
    annotated = set(re.findall(r"\[(.*?)]", annotated_text))
    predicted = {
        value
        for kind, value in values(re.sub(r"[\[\]]", "", annotated_text))
        if kind == "person"
    }
    assert len(annotated & predicted) >= max(
        recall * len(annotated), precision * len(predicted)
    )


def test_defined_terms_in_licenses_are_not_tagged_as_people():
    for spdx_id in ("Apache-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-SA-4.0"):
        assert (
            values(max((text for spdx, text in TEMPLATES if spdx == spdx_id), key=len))
            == []
        )


def test_dynamic_programming_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    segments = [(0, 1), (0, 2), (1, 2), (1, 4), (2, 4), (3, 5), (4, 5)]
    lattice = Lattice(*np.array(segments).T, rng.integers(0, 9, (len(segments), 2)))
    model = SemiCrf(rng.normal(size=(9, 2)), rng.normal(size=(3, 3)))

    def enumerate_paths(position):
        if position == 5:
            return [[]]
        steps = [
            ((n, label), end)
            for n, (start, end) in enumerate(segments)
            if start == position
            for label in (1, 2)
        ]
        return [
            [step, *rest]
            for step, end in [((None, 0), position + 1), *steps]
            for rest in enumerate_paths(end)
        ]

    def path_weight(path):
        emission_score = sum(
            model.weights[lattice.features[n], label - 1].sum()
            for n, label in path
            if label
        )
        return np.exp(
            emission_score
            + sum(
                model.transitions[pair]
                for pair in pairwise([0, *(step[1] for step in path), 0])
            )
        )

    assert model.best_entities(lattice) == [
        step for step in max(enumerate_paths(0), key=path_weight) if step[1]
    ]
    marginal_weights = [
        [
            sum(path_weight(path) for path in enumerate_paths(0) if (n, label) in path)
            for label in (1, 2)
        ]
        for n in range(7)
    ]
    assert model.expected_counts(lattice)[0] == pytest.approx(
        np.array(marginal_weights) / sum(map(path_weight, enumerate_paths(0)))
    )


def test_fit_learns_from_custom_annotations(spark):
    rows = [
        (
            f"badge K{n:04} opens door {n}",
            [("national_id", 6, 11), ("unheard_of", 0, 5)],
        )
        for n in range(40)
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    annotated_df = spark.createDataFrame([*rows, (None, None)], schema)
    assert pii.tag("door 7 and K9876", pii.fit(annotated_df)) == [
        ("national_id", 11, 16, False)
    ]
