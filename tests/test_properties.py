"""Property-based tests that check invariants on inputs generated by Hypothesis."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows, spark_hypothesis_settings, make_df
from tests.worked_example import COMMUNITIES
from throngmeter import schemas
from throngmeter.functions.clock import HOUR_MS
from throngmeter.plans.collector.ingest import dispositions, ingest
from throngmeter.plans.collector.registry import new_communities
from throngmeter.sources.store import Store

NAMES = [name for _, name, _ in COMMUNITIES]
OUTCOME_BY_BODY = {
    '{"data":{}}': "stored",
    "<html>": "parse_error",
    "{}": "missing_data",
    '{"error":404}': "not_found",
}

readings = st.tuples(
    st.integers(1, 7),
    st.integers(0, 5 * HOUR_MS),
    st.integers(1, 2**63 - 1),
    st.none() | st.integers(-9, 2**63 - 1),
)
response_strategy = st.tuples(
    st.sampled_from([*NAMES[:3], "stranger"]), st.sampled_from(list(OUTCOME_BY_BODY))
)


@spark_hypothesis_settings(4)
@given(
    st.lists(
        st.sampled_from(NAMES) | st.text("aA #\t", max_size=3), min_size=15, max_size=40
    )
)
def test_new_communities_get_ids_in_first_seen_order(spark, lines):
    unique_names = dict.fromkeys(
        name for name in map(str.strip, lines) if name and not name.startswith("#")
    )
    expected = [
        (key, name, True)
        for key, name in enumerate(
            (name for name in unique_names if name not in NAMES), 7
        )
    ]
    watchlist_df = make_df(spark, enumerate(lines), schemas.WATCHLIST)
    assert_rows(
        new_communities(make_df(spark, COMMUNITIES, schemas.COMMUNITIES), watchlist_df),
        expected,
    )
    assert (
        new_communities(
            make_df(spark, COMMUNITIES + expected, schemas.COMMUNITIES), watchlist_df
        ).collect()
        == []
    )


@spark_hypothesis_settings(3)
@given(st.lists(response_strategy, min_size=20, max_size=30), st.integers(1, 19))
def test_ingest_matches_sequential_reference_for_any_batch_split(
    spark, tmp_path_factory, responses, split_index
):
    states = {
        name: None if is_active else "inactive" for _, name, is_active in COMMUNITIES
    }
    expected = []
    for name, body in responses:
        expected.append(states.get(name, "unregistered") or OUTCOME_BY_BODY[body])
        if expected[-1] == "not_found":
            states[name] = "skipped"

    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    store.registry.append(make_df(spark, COMMUNITIES, schemas.COMMUNITIES))
    rows = [(i, name, i, 200, None, body) for i, (name, body) in enumerate(responses)]
    for batch in (rows[:split_index], rows[split_index - 1 :]):
        ingest(store, make_df(spark, batch, schemas.RESPONSES))
    assert_rows(
        dispositions(store).select("response_id", "disposition"), enumerate(expected)
    )
