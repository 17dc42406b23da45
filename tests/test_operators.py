"""Test the generic operators against brute-force results on skewed data."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.support import assert_rows, make_df, get_physical_plan
from throngmeter.operators import ordered
from throngmeter.operators.clustering import k_means
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.neighbours import nearest_neighbours
from throngmeter.operators.pairs import pairs_to_map
from throngmeter.operators.ranking import exact_percentiles, top_k, top_k_per_group
from throngmeter.schemas import DOUBLE, LONG, TEXT, schema

ROW_SCHEMA = schema(id=LONG, key=TEXT, time=LONG, value=LONG)
POINT_SCHEMA = schema(name=TEXT, point=ArrayType(DOUBLE))


def make_skewed_rows(count: int = 4000) -> list[tuple]:
    """Generate rows where half share a hot key, with mostly tied timestamps and a long run of null values."""
    rng = random.Random(1)
    rows = []
    for row_id in range(count):
        key = "hot" if row_id % 2 else rng.choice(["warm", f"cold{rng.randrange(300)}"])
        time = rng.choice([50, 50, rng.randrange(100)])
        is_null = rng.random() < 0.2 or (
            key == "hot" and count // 4 < row_id < count // 2
        )
        rows.append((row_id, key, time, None if is_null else rng.randrange(-50, 1000)))
    return rows


def group_rows(rows: list[tuple], keyed: bool = True) -> list[list[tuple]]:
    groups = collections.defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[row[1] if keyed else None].append(row)
    return list(groups.values())


def largest_task_share(df) -> float:
    partition_sizes = collections.Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with many shuffle partitions and no AQE coalescing, to expose partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    ("keys", "count"), [(["key"], 4000), ([], 1500), (["key"], 5), ([], 1)]
)
def test_scan_matches_sequential_reference(spark, keys, count):
    rows, expected = make_skewed_rows(count), []
    for group in group_rows(rows, bool(keys)):
        values = [row[3] for row in group]
        non_null_values = [value for value in values if value is not None]
        for position, row in enumerate(group):
            prior = [value for value in values[:position] if value is not None]
            following = next(
                (value for value in values[position + 1 :] if value is not None), None
            )
            previous = prior[-1] if prior else None
            total = sum(non_null_values) if non_null_values else None
            expected.append(
                (
                    *row,
                    previous,
                    following,
                    max(prior, default=None),
                    sum(prior),
                    total,
                    position,
                    len(group),
                )
            )
    scanned_df = ordered.scan(
        make_df(spark, rows, ROW_SCHEMA),
        keys,
        ["time", "id"],
        previous=ordered.previous_non_null("value"),
        following=ordered.next_non_null("value"),
        greatest=ordered.max_before("value"),
        running=ordered.sum_before("value"),
        whole=ordered.group_sum("value"),
        position=ordered.row_position(),
        size=ordered.group_size(),
    )
    assert_rows(scanned_df, expected)


def test_scan_distributes_hot_key_across_partitions(wide_spark):
    df = make_df(wide_spark, make_skewed_rows(), ROW_SCHEMA)
    assert (
        largest_task_share(
            ordered.scan(
                df, ["key"], ["time", "id"], before=ordered.previous_non_null("value")
            )
        )
        < 0.1
    )


def test_scan_plan_stays_small_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    df = session.range(60_000).withColumns(
        {"time": F.col("id") % 7, "flag": F.col("id") % 2 == 0}
    )
    scanned_df = ordered.scan(
        df, [], ["time", "flag", "id"], position=ordered.row_position()
    )
    session.conf.set("spark.sql.shuffle.partitions", "8")
    assert get_physical_plan(scanned_df).count("<= _place") < 100
    expected = enumerate(
        sorted(range(60_000), key=lambda row_id: (row_id % 7, row_id % 2 == 0, row_id))
    )
    assert_rows(scanned_df.select("position", "id"), expected)


def test_trailing_mean_spans_block_boundaries(spark):
    rows = [row for row in make_skewed_rows() if row[3] is not None]
    expected = [
        (
            row[0],
            (
                sum(prev_row[3] for prev_row in group[position - 3 : position]) / 3
                if position >= 3
                else None
            ),
        )
        for group in group_rows(rows)
        for position, row in enumerate(group)
    ]
    numbered_df = ordered.scan(
        make_df(spark, rows, ROW_SCHEMA),
        ["key"],
        ["time", "id"],
        position=ordered.row_position(),
    )
    assert_rows(
        ordered.trailing_mean(numbered_df, ["key"], "value", 3, "mean").select(
            "id", "mean"
        ),
        expected,
    )


def test_exact_percentiles_match_numpy(spark):
    rows = make_skewed_rows()
    quantiles = {"least": 0.0, "low": 0.05, "median": 0.5, "most": 1.0}
    non_null_groups = group_rows([row for row in rows if row[3] is not None])
    expected = [
        (
            group[0][1],
            len(group),
            *np.quantile([row[3] for row in group], list(quantiles.values())).tolist(),
        )
        for group in non_null_groups
    ]
    assert_rows(
        exact_percentiles(
            make_df(spark, rows, ROW_SCHEMA), ["key"], "value", "id", quantiles
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_overall_and_per_group(spark, k):
    rows = make_skewed_rows()
    df = make_df(spark, rows, ROW_SCHEMA)
    order_by = ["time", "id"]
    expected_overall = [
        (rank, *row) for rank, row in enumerate(group_rows(rows, keyed=False)[0][:k], 1)
    ]
    assert_rows(top_k(df, k, order_by), expected_overall, ordered=True)
    expected_per_group = [
        (*row, rank)
        for group in group_rows(rows)
        for rank, row in enumerate(group[:k], 1)
    ]
    assert_rows(top_k_per_group(df, ["key"], k, order_by), expected_per_group)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_salts_hot_keys_without_dropping_rows(wide_spark, how):
    rows = make_skewed_rows()
    labels = {"hot": 1, "unused": 2} | {f"cold{i}": i for i in range(200)}
    lookup_df = make_df(wide_spark, labels.items(), schema(key=TEXT, label=LONG))
    joined_df = skew_aware_join(
        make_df(wide_spark, rows, ROW_SCHEMA), lookup_df, ["key"], "id", how
    )
    expected = [
        (row[0], labels.get(row[1]))
        for row in rows
        if how == "left" or row[1] in labels
    ]
    assert_rows(joined_df.select("id", "label"), expected)
    assert largest_task_share(joined_df) < 0.1


def test_pairs_to_map_keeps_latest_value_per_key(spark):
    pairs = [
        (1, "a", "k", "old"),
        (3, "a", "k", None),
        (2, "a", "K", ""),
        (4, "b", "k", "1"),
        (4, "b", "k", "1"),
    ]
    df = make_df(spark, pairs, schema(id=LONG, owner=TEXT, key=TEXT, value=TEXT))
    assert_rows(
        pairs_to_map(df, ["owner"]), [("a", {"K": "", "k": None}), ("b", {"k": "1"})]
    )
    assert_rows(pairs_to_map(df.limit(0)), [({},)])


def _make_point_rows(points) -> list[tuple]:
    return [
        (f"p{i}", [float(value) for value in point]) for i, point in enumerate(points)
    ]


def _make_point_cloud() -> np.ndarray:
    """Generate uniform points, a dense cluster, a grid with tied distances, and one point filling a third of the rows."""
    rng = np.random.default_rng(2)
    grid = np.array(list(itertools.product([0, 0.25, 0.5], repeat=4)))
    return np.vstack(
        [
            rng.random((2400, 4)),
            rng.normal(0.5, 1e-4, (700, 4)),
            grid,
            np.full((1600, 4), 0.25),
        ]
    )


@pytest.mark.parametrize(
    "points",
    [_make_point_cloud(), np.array([[0, 0], [3, 4], [3, 4]]), np.array([[1, 1]])],
    ids=len,
)
def test_nearest_neighbours_are_exact(large_spark, points):
    points_by_name = dict(_make_point_rows(points))
    neighbours = collections.defaultdict(list)
    for row in sorted(
        nearest_neighbours(
            make_df(large_spark, points_by_name.items(), POINT_SCHEMA), 5
        ).collect()
    ):
        assert row.distance == pytest.approx(
            math.dist(points_by_name[row.name], points_by_name[row.neighbour]),
            abs=1e-12,
        )
        neighbours[row.name].append(row)
    for name, point in points_by_name.items():
        expected_distances = np.sort(np.linalg.norm(points - point, axis=1))[1:6]
        assert [row.rank for row in neighbours[name]] == list(
            range(1, len(expected_distances) + 1)
        )
        assert len({row.neighbour for row in neighbours[name]} - {name}) == len(
            expected_distances
        )
        assert np.allclose(
            [row.distance for row in neighbours[name]],
            expected_distances,
            rtol=0,
            atol=1e-12,
        )


def test_k_means_recovers_clusters_regardless_of_row_order(spark):
    rng = np.random.default_rng(3)
    labels = rng.choice(6, 3000, p=[0.5, 0.3, 0.1, 0.05, 0.03, 0.02])
    rows = _make_point_rows(np.eye(6)[labels] + rng.normal(0, 0.03, (3000, 6)))
    clusters = dict(
        k_means(make_df(spark, rows, POINT_SCHEMA), 6)
        .select("name", "cluster")
        .collect()
    )
    assert (
        len({(label, clusters[name]) for label, (name, _) in zip(labels, rows)})
        == len(set(clusters.values()))
        == 6
    )
    reordered_df = make_df(spark, rows[::-1], POINT_SCHEMA).repartition(3)
    assert (
        dict(k_means(reordered_df, 6).select("name", "cluster").collect()) == clusters
    )


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    clustered_df = k_means(
        make_df(
            spark,
            _make_point_rows([[0, 0]] * 20 + [[0, 1], [5, 5], [5, 5]]),
            POINT_SCHEMA,
        ),
        6,
    )
    assert sorted(
        row.cluster
        for row in clustered_df.select("point", "cluster").distinct().collect()
    ) == [0, 1, 2]


def test_k_means_finds_rare_cluster_and_reports_convergence(spark):
    coordinate = F.when(F.col("id") < 2, 500.0).otherwise(
        F.col("id") % 2 + F.col("id") / 1e7
    )
    points_df = spark.range(100_000).select("id", F.array(coordinate).alias("point"))
    cluster_sizes_df = (
        k_means(points_df, 3).groupBy("cluster", "converged").count().drop("cluster")
    )
    assert_rows(cluster_sizes_df, [(True, 2), (True, 49_999), (True, 49_999)])
    assert not k_means(points_df.filter("id < 9"), 3, max_passes=1).first().converged
