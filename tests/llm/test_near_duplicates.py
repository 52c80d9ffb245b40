"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from crewbrief.llm import near_duplicates, queries
from crewbrief.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)


def bag(text, shingle_size=5):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return Counter(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def similarity(x, y):
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = ((a, b, n) for (a, b), n in count_pairs.items() if a and b)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in count_pairs.items())
        for a, b, n in shared
    )


def brute_force_clusters(texts):
    bags, cluster_ids = {doc_id: bag(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    shingle_hashes = {
        doc_id: set(map(hash, shingles)) for doc_id, shingles in bags.items()
    }
    for left, right in combinations(texts, 2):
        if cluster_ids[left] != cluster_ids[right] and not shingle_hashes[
            left
        ].isdisjoint(shingle_hashes[right]):
            if similarity(bags[left], bags[right]) >= 0.8 - 1e-9:
                min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in cluster_ids.items()
                }
    cluster_sizes = Counter(cluster_ids.values())
    return [
        (doc_id, label, cluster_sizes[label]) for doc_id, label in cluster_ids.items()
    ]


def apply_random_edits(original, n_edits, rng, replacements):
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = rng.choice(replacements)
    return edited


def test_signatures_approximate_exact_probability_jaccard():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdef", rng.sample(range(1, 20), 6), k=k))
        for k in (1, 9, 40, 300, 900)
    ]
    bags = build_shingle_bags(pa.array(texts), 2)
    signatures = compute_signatures(bags, 4096)
    for left, right in combinations(range(len(texts)), 2):
        exact = similarity(bag(texts[left], 2), bag(texts[right], 2))
        assert probability_jaccard(bags, left, right) == pytest.approx(exact)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            exact, abs=0.03
        )
