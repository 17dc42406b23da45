"""Tests for benchmark decontamination, using a brute-force search as the reference."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    BENCHMARK,
    run_corpus_sql,
    documents,
    random_text,
    tokens,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, shared_tables_path
from throngmeter.llm import sql
from throngmeter.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    run_decontamination,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_text(1, 14)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Two Words"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]


def expected_contamination(docs, items, window_words=10):
    for doc_id, text in set(docs):
        words, matched_positions, matched_item_ids = (
            tokens(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, item_text in items:
            item_words = tokens(item_text, WORD_PATTERN)
            size = min(len(item_words), window_words)
            windows = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            } - {()}
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + size]) in windows
            ):
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, items, BENCHMARK))


def test_job_matches_reference_sql(spark):
    sf_dir = shared_tables_path("sf0.001")
    assert_rows(
        run_decontamination(spark, sf_dir), run_corpus_sql(sf_dir, sql.CONTAMINATION)
    )


def test_handles_edge_case_rows(large_spark):
    docs = [
        (1, QUESTION.upper().replace(" ", ",\n")),
        (2, " ".join(QUESTION.split()[:9])),
        (3, "two_words, two words; TWO  WORDS twö words"),
        (4, None),
        (5, ""),
        (6, f"{random_text(2, 60_000)} {QUESTION}"),
        (7, QUESTION),
        (7, QUESTION),
        (7, "another text under the same id"),
        (None, "a nameless item and two words"),
    ]
    result = find_contamination(
        documents(large_spark, docs), benchmark(large_spark, BENCHMARK_ITEMS)
    )
    assert_rows(result, expected_contamination(docs, BENCHMARK_ITEMS))


def test_handles_overlapping_windows_and_near_misses_with_small_vocabulary(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=size)))
        for item_id, size in enumerate([4, 6, 7, 9, 12, 15])
    ]
    result = find_contamination(
        documents(spark, docs), benchmark(spark, items), window_words=7, shingle_words=3
    )
    assert_rows(result, expected_contamination(docs, items, 7))


def test_lower_containment_tolerates_one_changed_word_at_any_position(spark):
    words = QUESTION.split()[:10]
    docs = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(10)]
    docs.append((10, " ".join([*words[:3], "x", *words[4:7], "y", *words[8:]])))
    items = benchmark(spark, [(1, " ".join(words))])
    result = find_contamination(
        documents(spark, docs), items, shingle_words=2, containment=7 / 9
    )
    assert sorted(row.doc_id for row in result.collect() if row.item_ids) == list(
        range(10)
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark,
        [
            (1, QUESTION),
            (1, "clean"),
            (None, QUESTION),
            (2, None),
            (3, "fine"),
            (3, "fine"),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert_rows(clean_docs, [row for row in docs.collect() if row.text != QUESTION])


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert_rows(
        find_contamination(documents(spark, [(1, QUESTION)]), benchmark(spark, [])),
        [(1, 14, [], [])],
    )


def test_rejects_shingles_longer_than_window(spark):
    with pytest.raises(ValueError, match="shingles"):
        find_contamination(documents(spark, []), benchmark(spark, []), window_words=3)
