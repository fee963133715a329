"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm.linking import link_within_groups
from starmart.llm.minhash import MinHash
from starmart.llm.near_dedup import remove_near_duplicates, mark_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)


def shingles(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build a near-threshold cluster, many exact duplicates, an edit chain and borderline pairs."""
    rng = random.Random(3)
    base = generate_text("base", 120)
    chain = [generate_text("chain", 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        apply_random_edits(base, rng, rng.randrange(1, 6)) for _ in range(150)
    ] + chain
    texts += [generate_text("flood", 20)] * 150 + [generate_text("flood", 20).upper()]
    for seed in range(30):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    return [*zip(rng.sample(range(-100, 900), len(texts)), texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_connected_components_match_brute_force(spark, request, block_rows):
    if block_rows == 4:
        request.getfixturevalue("shuffled_joins")
    rows = make_near_duplicate_rows()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    ids = sorted(set(shingle_sets) - {None})
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = reference_components(ids, edges) | {None: None}
    expected = Counter(
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n, _ in rows
    )
    result = mark_near_duplicates(
        with_colliding_columns(make_documents(spark, rows)), block_rows=block_rows
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, None),
        (5, ""),
        (None, text),
    ]
    rows += [
        (None, generate_text(2, 50)),
        *((6, f"{generate_text(3, 99)} {n}") for n in range(300)),
    ]
    result = remove_near_duplicates(
        with_colliding_columns(make_documents(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in result) == {2: 1, 4: 1, 5: 1, 6: 1, None: 1}
    assert_columns_preserved(result)


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def accept_all(left, _):
        comparisons.add(len(left))
        return np.arange(len(left))

    nodes = spark.range(5000).toDF("node")
    members = nodes.selectExpr("0L AS group", "node", "1 AS weight")
    payloads = nodes.selectExpr("node", "X'00' AS payload")
    edges = link_within_groups(
        members, payloads, lambda _: accept_all, block_weight=50
    ).collect()
    assert set(reference_components(range(5000), edges).values()) == {0}
    assert comparisons.value < 5500


def test_pruning_respects_miss_probability_and_stops_early():
    minhash = MinHash()
    match_rate = 0.75 + 0.25 / 256
    prune_probability = 0.0
    match_pmf = np.ones(1)
    batch_pmf = [
        math.comb(32, m) * match_rate**m * (1 - match_rate) ** (32 - m)
        for m in range(33)
    ]
    for min_matches in minhash.least_matches:
        match_pmf = np.convolve(match_pmf, batch_pmf)
        prune_probability += match_pmf[:min_matches].sum()
        match_pmf[:min_matches] = 0
    assert (
        prune_probability + (1 - 0.75**minhash.band_rows) ** minhash.bands
        <= minhash.miss_probability
    )
    assert (
        minhash.least_matches[0] >= 8
        and minhash.least_matches[-1] > 0.55 * minhash.length
    )


def test_signature_match_rates_are_consistent_with_independent_hashes():
    minhash = MinHash()
    match_rates = []
    collision_rates = []
    for seed in range(400):
        words = generate_text(seed, 44).encode().split()
        texts = b" ".join(words), b" ".join(words[:34])
        left, right = (minhash.minima(minhash.shingle_hashes(text)) for text in texts)
        match_rates.append(np.mean(minhash.signature(left) == minhash.signature(right)))
        collision_rates.append(np.mean(minhash.buckets(left) == minhash.buckets(right)))
    assert np.mean(match_rates) == pytest.approx(0.751, abs=0.005)
    assert np.std(match_rates) == pytest.approx(
        math.sqrt(0.75 * 0.25 / minhash.length), rel=0.15
    )
    assert np.mean(collision_rates) == pytest.approx(0.75**5, abs=0.01)
