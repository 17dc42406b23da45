"""Tests that raked probabilities match the target marginals and that sampling follows those probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.support import documents, random_text
from tests.support import assert_rows, shared_tables_path
from throngmeter.llm.mixing import (
    DIMENSIONS,
    mixture_plan,
    run_source_mixing,
    sample_mixture,
)


def compute_shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_job_matches_all_three_target_marginals(spark):
    rows = run_source_mixing(spark, shared_tables_path("sf0.01")).collect()
    assert (
        all(row.converged for row in rows) and max(row.probability for row in rows) == 1
    )
    for dimension in DIMENSIONS:
        sqrt_shares = {
            value: math.sqrt(share)
            for value, share in compute_shares(rows, dimension, lambda row: 1).items()
        }
        expected = {
            value: sqrt_share / sum(sqrt_shares.values())
            for value, sqrt_share in sqrt_shares.items()
        }
        assert compute_shares(
            rows, dimension, lambda row: row.probability
        ) == pytest.approx(expected, rel=1e-3)


def test_sampling_respects_explicit_shares_and_token_budget(large_spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["rare", None, "unwanted"]
    rows = [
        (doc_id, "w " * rng.randint(5, 15), rng.choice("aab"), rng.choice(sources))
        for doc_id in range(6000)
    ]
    targets = {
        "source": {"hot": 2, "rare": 1, None: 1, "absent": 5},
        "lang": {"a": 0.5, "b": 0.5},
    }
    docs = documents(large_spark, rows)
    options = {"topic": "topic", "targets": targets, "max_tokens": 15_000}
    plan = mixture_plan(docs, **options).collect()
    assert sum(row.n_tokens * row.probability for row in plan) == pytest.approx(15_000)
    for dimension, expected in (
        ("source", {"hot": 0.5, "rare": 0.25, None: 0.25}),
        ("lang", targets["lang"]),
    ):
        assert compute_shares(
            plan, dimension, lambda row: row.probability
        ) == pytest.approx(expected, rel=1e-3)
        assert compute_shares(
            plan, dimension, lambda row: row.sampled
        ) == pytest.approx(expected, abs=0.04)
    sampled_ids = {row.doc_id for row in plan if row.sampled}
    assert_rows(
        sample_mixture(docs, **options),
        [row for row in docs.collect() if row.doc_id in sampled_ids],
    )


@pytest.mark.parametrize("labels", [("a", "new"), (None, None)])
def test_rare_label_is_fully_sampled_without_reducing_sample_size(spark, labels):
    rows = [
        (doc_id, "w " * 1000, "aab"[doc_id % 3], "xxxy"[doc_id % 4])
        for doc_id in range(240)
    ]
    plan = (
        mixture_plan(documents(spark, [*rows, (999, "w " * 20, *labels)]), "topic")
        .orderBy("doc_id")
        .collect()
    )
    *common, rare = plan
    assert sum(
        row.n_tokens * row.probability for row in plan
    ) / 240_020 == pytest.approx(0.4, rel=1e-3)
    assert (
        rare.probability == 1
        and all(row.converged for row in plan)
        and not any(row.shortfall for row in common)
    )
    shortfalls = []
    for dimension in ("source", "lang"):
        sqrt_shares = {
            value: math.sqrt(share)
            for value, share in compute_shares(plan, dimension, lambda row: 1).items()
        }
        actual_share = compute_shares(plan, dimension, lambda row: row.probability)[
            rare[dimension]
        ]
        shortfalls.append(
            1 - actual_share * sum(sqrt_shares.values()) / sqrt_shares[rare[dimension]]
        )
        sqrt_shares = {row[dimension]: sqrt_shares[row[dimension]] for row in common}
        expected = {
            value: sqrt_share / sum(sqrt_shares.values())
            for value, sqrt_share in sqrt_shares.items()
        }
        assert compute_shares(
            common, dimension, lambda row: row.probability
        ) == pytest.approx(expected, rel=1e-3)
    assert rare.shortfall == pytest.approx(max(shortfalls), rel=1e-3)


def test_other_cells_compensate_for_fully_sampled_cell(spark):
    cells = [(700, "a", "x"), (140, "a", "y"), (140, "b", "x"), (20, "b", "y")]
    docs = documents(
        spark,
        [
            (doc_id, "w " * n_words, *labels)
            for doc_id, (n_words, *labels) in enumerate(cells)
        ],
    )
    targets = {"source": {"x": 0.7, "y": 0.3}, "lang": {"a": 0.7, "b": 0.3}}
    plan = mixture_plan(docs, "topic", targets=targets).orderBy("doc_id").collect()
    assert [row.n_tokens * row.probability for row in plan] == pytest.approx(
        [180, 100, 100, 20], rel=1e-3
    )
    assert all(row.converged and not row.shortfall for row in plan)


def test_raking_gives_same_probabilities_on_small_and_large_data_paths(
    spark, large_spark
):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "w " * rng.randint(1, 9),
            rng.choice("aab"),
            rng.choice([*"xxy", None]),
        )
        for doc_id in range(60)
    ]
    small_path_result, large_path_result = (
        dict(
            mixture_plan(documents(session, rows), "topic", max_sweeps=3)
            .select("doc_id", "probability")
            .collect()
        )
        for session in (spark, large_spark)
    )
    assert small_path_result == pytest.approx(large_path_result)


def test_conflicting_targets_are_reported_as_not_converged(spark):
    docs = documents(spark, [(1, "x", "a", "only-a"), (2, "y", "b", "only-b")])
    targets = {"source": {"only-a": 0.9, "only-b": 0.1}, "lang": {"a": 0.2, "b": 0.8}}
    plan = mixture_plan(docs, targets=targets, max_sweeps=2)
    assert_rows(
        plan.select("doc_id", "probability", "converged"),
        [(1, 0.25, False), (2, 1.0, False)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "s"),
        (2, " ", "a", "mute"),
        (None, random_text(1, 50_000), None, "s"),
    ]
    rows += [(3, "a\nb", "a", "s")] * 2
    plan = mixture_plan(documents(spark, rows), targets={"source": 0.0}, max_sweeps=2)
    expected = [
        (1, 0, 1.0, True),
        (2, 0, 0.0, False),
        (None, 50_000, 1.0, True),
        *[(3, 2, 1.0, True)] * 2,
    ]
    assert_rows(plan.select("doc_id", "n_tokens", "probability", "sampled"), expected)


def test_handles_empty_input_and_rejects_unknown_target_dimension(spark):
    assert mixture_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="targets"):
        mixture_plan(documents(spark, []), targets={"colour": 1.0})
