"""Tests for near-duplicate grouping, using an all-pairs comparison as the reference."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import run_corpus_sql, documents, random_text, tokens
from tests.support import assert_rows, make_df, shared_tables_path
from throngmeter.llm import sql
from throngmeter.llm.components import connected_components
from throngmeter.llm.minhash import Similarity, min_required_matches
from throngmeter.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    run_near_duplicates,
)
from throngmeter.schemas import LONG, schema


def shingles(text):
    words = tokens(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def label_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def expected_duplicate_groups(docs, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    pairs = itertools.combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in label_components(shingle_sets, edges).items()
    ]


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}-{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def test_job_matches_reference_sql(spark):
    sf_dir = shared_tables_path("sf0.01")
    assert_rows(
        run_near_duplicates(spark, sf_dir),
        run_corpus_sql(sf_dir, sql.NEAR_DUPLICATE_GROUPS),
    )


def test_finds_all_duplicates_in_oversized_buckets(large_spark):
    rng = random.Random(0)
    base = random_text(1, 120)
    passage = random_text(2, 90)
    variants = [
        replace_words(base, rng.sample(range(120), rng.randint(1, 3)), i)
        for i in range(90)
    ]
    partial_matches = [f"{passage} {random_text(100 + i, 14)}" for i in range(40)]
    near_duplicates = [f"{text} more" for text in partial_matches[::3]]
    chain = [
        replace_words(random_text(3, 150), range(0, 12 * steps, 6), "chain")
        for steps in range(12)
    ]
    texts = [*variants, *partial_matches, *near_duplicates, *chain, *[base] * 30]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    assert_rows(
        near_duplicate_groups(documents(large_spark, docs), 0.85, block_nodes=6),
        expected_duplicate_groups(docs, 85),
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = random_text(4, 24).split()
    long_text = random_text(5, 80_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        long_text,
        f"{long_text} end",
        "a " * 50,
    ]
    texts += [
        "a " * 5,
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[5:]),
        f"{long_text[:9000]} {random_text(6, 9000)}",
    ]
    docs = list(enumerate(texts))
    expected = expected_duplicate_groups(docs, 80)
    assert [row[2] for row in expected[13:16]] == [13, 13, 15]
    assert_rows(near_duplicate_groups(documents(spark, docs)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = random_text(7, 60)
    text_b = random_text(8, 60)
    text_c = random_text(9, 60)
    docs = documents(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (6, f"{text_a} x"),
            (5, text_b),
            (None, text_c),
            (1, text_c),
            (2, None),
            (3,),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c), (2, None), (3, None)],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 99)), (7, 7)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = [
        pair
        for pair in label_components(range(200), edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows(
        connected_components(make_df(spark, edges, schema(node=LONG, root=LONG))),
        expected,
    )


@pytest.mark.parametrize("hashes", [32, 128, 296])
def test_false_negative_rate_at_threshold_is_near_target(hashes):
    min_matches = min_required_matches(hashes, 0.85, 1e-6)
    miss_rate = sum(
        math.comb(hashes, count) * 0.85**count * 0.15 ** (hashes - count)
        for count in range(min_matches)
    )
    assert 1e-8 < miss_rate < 1e-5


def test_signatures_prune_lsh_candidates_far_below_threshold():
    similarity = Similarity(0.85, 5, 1e-5)
    passage = random_text(1, 150)
    texts = [f"{passage} {random_text(seed, 40)}" for seed in range(10, 50)]
    signatures = similarity.sketch(pa.array([*texts, f"{texts[3]} more"])).field(
        "signature"
    )
    bands = np.array(signatures.to_pylist())
    assert np.triu((bands[:, None] == bands).any(axis=2), 1).sum() > 300
    pairs = list(zip(*similarity.likely_pairs(signatures, np.zeros(41))))
    assert (3, 40) in pairs and len(pairs) < 10
