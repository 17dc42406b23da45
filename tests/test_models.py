"""Test the models against brute-force references, synthetic ground truth and held-out data."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows,
    make_df,
    read_json_documents,
    read_rows,
    run_sql,
    shared_tables_path,
)
from throngmeter import schemas
from throngmeter.functions.clock import DAY_MS, HOUR_MS
from throngmeter.plans.models import (
    confidence,
    counts,
    forecast,
    growth,
    rhythms,
    risk,
    site_index,
    sketches,
    vitality,
)
from throngmeter.plans.reports.sql import DAY, HOUR, SAMPLES_WITH_NAMES, SAMPLE_ACTIVE
from throngmeter.sources.inputs import read_history, read_table


def make_history(spark, readings: list[tuple]):
    """Build samples with generated IDs, and an active community ``c<id>`` for each community ID below 1000."""
    samples = [(sample_id, *row) for sample_id, row in enumerate(readings)]
    communities = [
        (key, f"c{key}", True) for key in {row[0] for row in readings} if key < 1000
    ]
    return make_df(spark, samples, schemas.SAMPLES), make_df(
        spark, communities, schemas.COMMUNITIES
    )


def simulate_audience(
    rng: random.Random, level: float, peak_hour: int, hour: int
) -> float:
    return level * math.exp(
        0.6 * math.cos((hour - peak_hour) * math.pi / 12) + rng.gauss(0, 0.12)
    )


def mean_absolute_log_error(predicted, actual) -> float:
    return float(np.abs(np.log1p(predicted) - np.log1p(actual)).mean())


def roc_auc(scores: pd.DataFrame) -> float:
    positives, negatives = (
        scores.risk[scores.vanished == label].to_numpy() for label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def expected_profiles(data_dir: str) -> pd.DataFrame:
    query = f"SELECT name, hour(epoch_ms(ts_ms)) // 3 AS slot, accounts_active FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0"
    means = (
        run_sql(data_dir, query)
        .df()
        .pivot_table("accounts_active", "name", "slot")
        .dropna()
    )
    return means.div(means.sum(axis=1), axis=0).dropna()


@pytest.fixture(params=["shared", "odd"])
def folder(request, odd_dump) -> str:
    return odd_dump if request.param == "odd" else shared_tables_path("sf0.01")


def test_approx_percentile_rank_error_is_within_half_a_point(spark, folder):
    valid_samples = "samples WHERE accounts_active >= 0 AND subscribers > 0"
    reference = run_sql(
        folder,
        f"SELECT {DAY}::VARCHAR AS day, {SAMPLE_ACTIVE} AS active FROM {valid_samples}",
    ).df()
    estimates = sketches.run_approx_activity_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * (reference.day.nunique() + 1)
    for period, percentile, sample_count, active in estimates:
        values = (
            reference.active
            if period == "all"
            else reference.active[reference.day == period]
        )
        assert sample_count == len(values)
        assert (
            100 * (values < active).mean() - 0.5
            <= percentile
            <= 100 * (values <= active).mean() + 0.5
        )


def test_approx_community_counts_are_within_five_percent(spark):
    rng = random.Random(1)
    sizes = {0: 1, 1: 30_000, 2: 8000, 24: 40, 25: 3, 49: 500}
    polled = {
        hour: [rng.randrange(60_000) for _ in range(size)]
        for hour, size in sizes.items()
    }
    samples, _ = make_history(
        spark, [(key, hour * HOUR_MS) for hour, keys in polled.items() for key in keys]
    )
    estimates = sketches.approx_communities_polled(
        sketches.hourly_community_sketches(samples)
    ).collect()
    assert {row.hour // 3600: row.sample_count for row in estimates} == sizes
    for row in estimates:
        polled_24h = {
            key
            for hour, keys in polled.items()
            if 0 <= row.hour // 3600 - hour < 24
            for key in keys
        }
        assert row.polled_hour == pytest.approx(
            len(set(polled[row.hour // 3600])), rel=0.05
        )
        assert row.polled_24h == pytest.approx(len(polled_24h), rel=0.05)


def test_balanced_sample_is_uniform_weighted_and_deterministic(spark, folder):
    samples = read_table(spark, folder, "samples")
    histories = collections.defaultdict(list)
    for row in read_rows(folder, "samples"):
        histories[row[1]].append(row[:5])
    sampled_rows = sketches.balanced_sample(samples).collect()
    sizes = collections.Counter(row.community_id for row in set(sampled_rows))
    assert sizes == {key: min(len(rows), 50) for key, rows in histories.items()}
    assert sum(row.weight for row in sampled_rows) == pytest.approx(
        sum(map(len, histories.values()))
    )
    positions = [
        (histories[row[1]].index(row[:5]) + 0.5) / len(histories[row[1]])
        for row in sampled_rows
    ]
    assert abs(np.mean(positions) - 0.5) <= 2 / math.sqrt(len(sampled_rows))
    assert_rows(sketches.balanced_sample(samples.repartition(5)), sampled_rows)


def _binary_segmentation(days: list[tuple]) -> list[list[tuple]]:
    def cost(segment: list[tuple]) -> float:
        return np.var([value for _, value in segment]) * len(segment)

    gains = {
        split: cost(days) - cost(days[:split]) - cost(days[split:])
        for split in range(3, len(days) - 2)
    }
    best = max(gains, key=gains.get, default=None)
    return (
        _binary_segmentation(days[:best]) + _binary_segmentation(days[best:])
        if best and gains[best] > 0.5
        else [days]
    )


def test_change_points_match_reference_binary_segmentation(spark, folder):
    query = f"SELECT name, {DAY}, ln(1 + avg(accounts_active)) FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0 GROUP BY 1, 2"
    series = collections.defaultdict(list)
    for name, day, value in sorted(run_sql(folder, query).fetchall()):
        series[name].append((day, value))
    expected = [
        (
            name,
            segment[0][0],
            segment[-1][0],
            len(segment),
            sum(value for _, value in segment) / len(segment),
        )
        for name, days in series.items()
        for segment in _binary_segmentation(days)
    ]
    assert len(expected) > len(series)
    assert_rows(growth.run_activity_change_points(spark, folder), expected)


def test_segmentation_breaks_ties_by_earliest_split():
    assert growth.segment_bounds(
        np.array([0.1, 0.1, 0.1, 1.2, 2.3, 2.3, 2.3]), 3, 0.5
    ) == [0, 3, 7]


def test_similar_rhythms_returns_nearest_neighbour_profiles(spark, folder):
    profiles = expected_profiles(folder)
    rows = rhythms.run_similar_rhythms(spark, folder).collect()
    assert len(rows) == 5 * len(profiles)
    for name, rank, neighbour, distance in rows:
        distances = pd.Series(
            np.linalg.norm(profiles - profiles.loc[name], axis=1), profiles.index
        ).drop(name)
        assert (
            distance
            == pytest.approx(distances[neighbour])
            == np.sort(distances)[rank - 1]
        )


def test_rhythm_clusters_are_compact_and_centroids_are_saved(spark, tmp_path):
    profiles = expected_profiles(shared_tables_path("sf0.01"))
    members = rhythms.run_rhythm_clusters(
        spark, shared_tables_path("sf0.01"), output=str(tmp_path)
    ).toPandas()
    members = members.set_index("name").loc[profiles.index]
    centroids = profiles.groupby(members.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert set(members.cluster) == set(range(6))
    assert np.allclose(
        members.distance, distances[np.arange(len(members)), members.cluster]
    )
    assert (distances.argmin(axis=1) == members.cluster).mean() >= 0.99
    assert (members.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 4
    stored = sorted(spark.read.parquet(str(tmp_path)).collect())
    assert np.allclose([row.centre for row in stored], centroids) and sum(
        row.size for row in stored
    ) == len(members)
    assert all(row.converged for row in stored)


def _generate_linked_hour_counts(rng: random.Random) -> dict[tuple[int, int], int]:
    """Generate (community, hour) counts in three components: a dense group, an unordered chain and an isolated hour."""
    cells = [
        (key, hour) for key in range(12) for hour in range(10) if rng.random() < 0.6
    ]
    chain = [24, 21, 25, 20, 23, 22]
    cells += [
        (100 + link, hour) for link in range(5) for hour in chain[link : link + 2]
    ]
    return {cell: rng.randrange(1, 500) for cell in [*cells, (200, 40)]}


def test_site_index_matches_least_squares_per_connected_component(spark):
    cells = _generate_linked_hour_counts(random.Random(4))
    ignored = [
        (1000, 50 * HOUR_MS, 1, 9),
        (1000, 0, 1, 9),
        (0, 40 * HOUR_MS, 1, 0),
        (0, 41 * HOUR_MS, 1, None),
    ]
    history = make_history(
        spark,
        [(key, hour * HOUR_MS, 1, count) for (key, hour), count in cells.items()]
        + ignored,
    )
    table = pd.DataFrame(list(cells), columns=["key", "hour"])
    design = np.hstack([pd.get_dummies(table.hour), pd.get_dummies(table.key)]).astype(
        float
    )
    hours = sorted(set(table.hour))
    effects = pd.Series(
        np.linalg.lstsq(design, np.log(list(cells.values())), rcond=None)[0][
            : len(hours)
        ],
        hours,
    )
    effects -= effects.groupby(effects.index // 20).transform("mean")
    expected = [
        (3600 * hour, int((table.hour == hour).sum()), 100 * math.exp(effects[hour]))
        for hour in hours
    ]

    fit = site_index.site_activity_index(*history)
    assert fit.converged
    assert_rows(fit.index, expected)
    assert site_index.site_activity_index(*history, max_steps=1).report().first()[
        :2
    ] == (False, 1)


def test_forecast_beats_mean_baseline_on_held_out_days(spark, tmp_path):
    data_dir = shared_tables_path("sf0.01")
    predictions = forecast.run_activity_forecast(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        WITH hourly AS (
            SELECT name, {HOUR} AS hour, avg(accounts_active) AS audience,
                hour > (SELECT max({HOUR}) FROM samples) - 48 * 3600 AS is_test
            FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0 GROUP BY 1, 2
        )
        SELECT name, hour, audience, avg(audience) FILTER (NOT is_test) OVER (PARTITION BY name) FROM hourly
        QUALIFY is_test AND count(*) FILTER (NOT is_test) OVER (PARTITION BY name) >= 24
    """
    assert_rows(
        predictions.drop("predicted"), run_sql(data_dir, expected_sql).fetchall()
    )
    pdf, (errors,) = predictions.toPandas(), read_json_documents(tmp_path / "errors")
    assert errors["predicted_error"] == pytest.approx(
        mean_absolute_log_error(pdf.predicted, pdf.actual)
    )
    assert errors["predicted_error"] <= 0.75 * mean_absolute_log_error(
        pdf.baseline, pdf.actual
    )


def test_forecast_learns_daily_seasonality_without_future_leakage(spark):
    rng = random.Random(5)
    past = [
        (1, hour * HOUR_MS, 1, int(simulate_audience(rng, 500, 20, hour)))
        for hour in range(240)
    ]
    edge_cases = [
        (1, 0, 1, None),
        (1, 0, 1, -5),
        (2, 0, 1, 5),
        *((3, (day - 3000) * DAY_MS, 1, 0) for day in range(30)),
    ]
    histories = [
        make_history(spark, past + edge_cases + future)[0]
        for future in ([], [(1, 240 * HOUR_MS, 1, 10**9)])
    ]
    models = [forecast.fit_forecast(samples, 240 * HOUR_MS) for samples in histories]
    forecasts = [forecast.forecast(model, 240 * 3600, 24) for model in models]
    rows = forecasts[0].collect()
    assert_rows(forecasts[1], rows)
    assert {row.predicted for row in rows if row.community_id != 1} == {0.0} and len(
        rows
    ) == 48
    assert max(rows, key=lambda row: row.predicted).hour // 3600 % 24 in (19, 20, 21)


def test_imputation_beats_mean_baseline_and_fills_only_missing_counts(spark, tmp_path):
    data_dir = shared_tables_path("sf0.01")
    pdf = counts.run_impute_active_counts(spark, data_dir, str(tmp_path)).toPandas()
    known_count_sql = (
        "count(*) FILTER (accounts_active >= 0) OVER (PARTITION BY community_id)"
    )
    eligible_sql = f"SELECT sample_id FROM samples QUALIFY {known_count_sql} >= 10"
    assert sorted(pdf.sample_id) == sorted(
        run_sql(data_dir, eligible_sql).df().sample_id
    )
    assert np.isfinite(pdf.estimate).all() and (pdf.estimate >= 0).all()
    assert (pdf.is_missing == ~(pdf.accounts_active >= 0)).all()
    known = pdf[~pdf.is_missing]
    means = known.groupby("community_id").accounts_active.transform("mean")
    assert mean_absolute_log_error(
        known.estimate, known.accounts_active
    ) <= 0.7 * mean_absolute_log_error(means, known.accounts_active)

    imputed = spark.read.parquet(str(tmp_path))
    assert (
        imputed.where("is_estimated AND accounts_active >= 0").count()
        == pdf.is_missing.sum()
    )
    unchanged = imputed.where("NOT is_estimated").to(schemas.SAMPLES)
    assert (
        read_table(spark, data_dir, "samples").exceptAll(unchanged).count()
        == pdf.is_missing.sum()
    )


def test_expected_count_is_leave_one_out(spark):
    others = [
        (key, step * HOUR_MS // 2, 1, [7, 30, None, -1, 0][step % 5])
        for key in (1, 2, 3)
        for step in range(60)
    ]
    samples, _ = make_history(
        spark,
        [(1, HOUR_MS, 1, 3), (2, HOUR_MS, 1, 10**12), (3, HOUR_MS, 1, None), *others],
    )
    first, *rest = [
        row.expected
        for row in counts.with_expected_count(samples, 10)
        .where("sample_id < 3")
        .collect()
    ]
    assert rest == pytest.approx([first, first])


@pytest.mark.parametrize("blurred_below", [30, math.inf])
def test_defuzzing_reduces_error_and_intervals_cover_true_counts(spark, blurred_below):
    rng = random.Random(6)
    readings = []
    true_counts = []
    for key in range(40):
        level = 4 * 1.065**key
        for hour in range(0, 24 * 21, 1 + key % 2):
            count = int(
                simulate_audience(rng, level, key, hour) * (8 if hour == 100 else 1)
                + 0.5
            )
            if is_fuzzed := count < blurred_below:
                true_counts.append(count)
                count = max(0, count + rng.randint(-5, 5))
            readings.append(
                (key, hour * HOUR_MS, 1, count, None, None, None, is_fuzzed)
            )
    edge_cases = [
        (0, 0, 1, None, None, None, None, True),
        (0, 0, 1, 3),
        (0, 0, 1, 3, None, None, None, False),
    ]
    isolated = [(50, 0, 1, 3, None, None, None, True)]
    *rows, isolated_row = sorted(
        counts.defuzz_active_counts(
            *make_history(spark, readings + edge_cases + isolated)
        ).collect()
    )
    assert (
        isolated_row.estimate == 3 and isolated_row.low == 0 and isolated_row.high > 6
    )

    reported, estimate, low, high = np.array([row[3:7] for row in rows]).T
    assert (
        np.abs(estimate - true_counts).mean()
        < 0.8 * np.abs(reported - true_counts).mean()
    )
    assert 0.85 <= ((low <= true_counts) & (true_counts <= high)).mean() <= 0.97
    assert ((0 <= low) & (low <= estimate) & (estimate <= high)).all() and np.abs(
        estimate - true_counts
    ).max() < 12


def test_defuzzing_returns_null_interval_when_noise_cannot_be_estimated(spark):
    readings = [
        (1, hour * HOUR_MS, 1, 3 + hour % 4, None, None, None, True)
        for hour in range(9)
    ]
    result = counts.defuzz_active_counts(*make_history(spark, readings)).select(
        "estimate", "low", "high", "known"
    )
    assert_rows(result, [(float(reading[3]), None, None, 9) for reading in readings])


def test_anomaly_ranking_covers_all_sampled_communities_and_detects_jumps_in_sparse_data(
    spark,
):
    samples, communities = read_history(spark, shared_tables_path("sf0.1"))
    zero_activity = [
        (-1, hour * HOUR_MS, 500 if hour < 200 else 5000, 0) for hour in range(400)
    ]
    rarely_polled = [
        (-2, day * DAY_MS, 500 if day < 14 else 5000, 5 + day % 3)
        for day in range(0, 28, 2)
    ]
    extra_samples, extra_communities = make_history(
        spark, [*zero_activity, *rarely_polled, (-3, 0, None, None)]
    )
    ranking = sorted(
        vitality.unusual_communities(
            samples.union(extra_samples), communities.union(extra_communities)
        ).collect()
    )
    assert (
        len(ranking)
        == communities.join(samples, "community_id", "left_semi").count() + 3
    )
    assert [(row.name, row.hours) for row in ranking[:2]] == [("c-1", 400), ("c-2", 14)]
    assert [(row.score, row.hours) for row in ranking if row.name == "c-3"] == [
        (0.0, 0)
    ]


def test_ranking_confidence_approximates_exhaustive_bootstrap(spark):
    rng, days = random.Random(8), range(5)
    readings = [
        (key, day * DAY_MS, 100, rng.randrange(4))
        for key in range(14)
        for day in days
        if (key + day) % 4
    ]
    readings += [
        (20, 0, 0, 1),
        (21, 0, 10, None),
        (22, DAY_MS, 1, 1),
        (1000, 9 * DAY_MS, 1, 1),
    ]
    bootstrap_means = collections.defaultdict(list)
    top_k_counts = collections.Counter()
    for resample in itertools.product(days, repeat=len(days)):
        activity_by_name = collections.defaultdict(list)
        for key, ts_ms, subscribers, accounts in readings:
            if subscribers and accounts is not None:
                activity_by_name[f"c{key}"] += [
                    100 * accounts // subscribers
                ] * resample.count(ts_ms // DAY_MS)
        ranked = sorted(
            (-sum(values) / len(values), name)
            for name, values in activity_by_name.items()
            if values
        )
        top_k_counts.update(name for _, name in ranked[:3])
        for negated_mean, name in ranked:
            bootstrap_means[name].append(-negated_mean)

    samples, communities = make_history(spark, readings)
    rows = confidence.ranking_confidence(samples, communities, k=3).collect()
    assert len(rows) == 17
    for row in rows:
        assert row.chance == pytest.approx(top_k_counts[row.name] / 5**5, abs=0.07)
        if row.name not in bootstrap_means:
            assert row.active is row.low is row.high is None
            continue
        for bound, quantiles in ((row.low, [0.02, 0.08]), (row.high, [0.92, 0.98])):
            lower, upper = np.quantile(bootstrap_means[row.name], quantiles)
            assert lower - 1e-9 <= bound <= upper + 1e-9
    assert_rows(
        confidence.ranking_confidence(samples.repartition(5), communities, k=3), rows
    )


def test_unusual_communities_ranks_injected_anomalies_first(spark):
    rng = random.Random(7)
    readings = [(70, 0, 5, 5), (1000, 0, 5, 5), (4, 0, None, None)]
    for key in range(60):
        size = 10 ** rng.uniform(4.2, 4.8)
        daily_growth = rng.uniform(0, 0.002)
        for hour in range(0, 24 * 21, 2):
            subscribers = size * (1 + daily_growth * hour / 24)
            accounts_active = simulate_audience(rng, size / 100, key, hour)
            if key == 0 and hour > 200:
                subscribers *= 1.4
            elif key == 1:
                accounts_active = size / 100
            elif key == 2 and hour == 200:
                subscribers *= 10
            readings.append(
                (key, hour * HOUR_MS, int(subscribers), int(accounts_active))
            )
    ranking = sorted(
        vitality.unusual_communities(*make_history(spark, readings)).collect()
    )
    assert [row.rank for row in ranking] == list(range(1, 62))
    assert {(row.name, row.reason) for row in ranking[:2]} == {
        ("c0", "subscriber_jump"),
        ("c1", "rhythm_strength"),
    }
    assert ranking[2].score < ranking[1].score / 4


def test_risk_model_learns_from_history_and_scores_after_reload(spark, tmp_path):
    data_dir = shared_tables_path("sf0.1")
    scores = risk.run_deactivation_risk(spark, data_dir, str(tmp_path)).toPandas()
    candidates = run_sql(
        data_dir, f"SELECT DISTINCT name FROM {SAMPLES_WITH_NAMES} WHERE is_active"
    ).df()
    assert sorted(scores.name) == sorted(candidates.name)
    assert scores.risk.between(0, 1).all() and roc_auc(scores) >= 0.7
    (evaluation,) = read_json_documents(tmp_path / "evaluation")
    assert evaluation["held_out_auc"] == pytest.approx(roc_auc(scores))
    model = risk.load_risk_model(spark, str(tmp_path))
    features = risk.risk_features(read_table(spark, data_dir, "samples"))
    rescored = risk.with_risk(model, features).select("community_id", "risk")
    assert (
        scores.merge(rescored.toPandas(), on="community_id")[["risk_x", "risk_y"]]
        .corr()
        .iloc[0, 1]
        > 0.95
    )


def test_risk_score_has_no_label_leakage(spark, tmp_path):
    history = make_history(
        spark,
        [
            (key, day * DAY_MS, 100 + key, key * day % 17)
            for key in range(60)
            for day in (0, 9)
        ],
    )

    def compute_risks(vanished_ids: list[int]) -> dict[int, float]:
        responses = make_df(
            spark,
            [(key, f"c{key}", 0, 404, None, '{"error":404}') for key in vanished_ids],
            schemas.RESPONSES,
        )
        return dict(
            risk.deactivation_risk(*history, responses, str(tmp_path))
            .select("community_id", "risk")
            .collect()
        )

    before = compute_risks([*range(15)])
    after = compute_risks([*range(15), 40])
    assert after[40] == pytest.approx(before[40]) and after != pytest.approx(before)


def test_risk_model_scores_all_communities_without_positive_labels(
    spark, tmp_path, odd_dump
):
    empty_responses = make_df(spark, [], schemas.RESPONSES)
    scores = risk.deactivation_risk(
        *read_history(spark, odd_dump), empty_responses, str(tmp_path)
    ).collect()
    assert scores and all(0 < row.risk < 0.5 and not row.vanished for row in scores)
    assert read_json_documents(tmp_path / "evaluation")[0]["held_out_auc"] is None
