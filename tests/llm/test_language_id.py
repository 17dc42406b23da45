"""Tests for language identification accuracy, and for cross-parsing against a brute-force search."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_corpus_sql, documents, random_text
from tests.support import assert_rows, shared_tables_path
from throngmeter.llm.language_id import (
    count_phrases,
    filter_by_language_confidence,
    predict_language,
    run_language_id,
    build_suffix_automaton,
    train_languages,
)

# Three synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "cc": "абвгд", "jj": "あいうえお"}
LABELLED_DOCS = [
    (seed, random_text(seed, 200, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(4)
]


def collect_predictions(model, docs):
    rows = docs.select("doc_id", predict_language(model)).collect()
    return {
        doc_id: (prediction.lang_pred, prediction.score) for doc_id, prediction in rows
    }


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_count_matches_greedy_longest_match_parse(sample, text):
    n_phrases, start = 0, 0
    while start < len(text):
        match_ends = [
            end for end in range(start + 1, len(text) + 1) if text[start:end] in sample
        ]
        n_phrases, start = n_phrases + 1, max(match_ends, default=start + 1)
    states = build_suffix_automaton(sample.encode())
    arcs = np.array(
        [
            (state, *arc)
            for state, transitions in enumerate(states)
            for arc in transitions.items()
        ]
    )
    input_bytes = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    assert len(states) <= 2 * len(sample)
    assert count_phrases(input_bytes, *arcs.T).tolist() == [n_phrases]


def test_predicts_language_of_held_out_documents(spark):
    sf_dir = shared_tables_path("sf0.01")
    true_labels = dict(run_corpus_sql(sf_dir, "SELECT doc_id, lang FROM documents"))
    rows = run_language_id(spark, sf_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_handles_edge_case_rows(large_spark):
    edge_cases = [
        (20, "xyz", None),
        (21, None, "zz"),
        (22, "123", "zz"),
        (None, random_text(9, 50, "абвгд"), "cc"),
    ]
    model = train_languages(
        documents(large_spark, [*LABELLED_DOCS, *LABELLED_DOCS[:1] * 20, *edge_cases]),
        sample_bytes=2000,
    )
    mixed_text = (
        f"{random_text(30, 5000, 'abcde')} {random_text(31, 50_000, 'あいうえお')}"
    )
    docs = documents(
        large_spark,
        [(1, None), (2, ""), (3, "12 €!"), (4, "ГАД"), (None, mixed_text), (6, "xyz")],
    )
    predictions = collect_predictions(model, docs)
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0.0)
    assert (predictions[4][0], predictions[None], predictions[6]) == (
        "cc",
        ("jj", 1.0),
        ("cc", 1 / 3),
    )
    assert_rows(
        filter_by_language_confidence(docs, model),
        docs.filter("doc_id = 4 OR doc_id IS NULL").collect(),
    )


def test_single_language_model_filters_out_unknown_script(spark):
    model = train_languages(documents(spark, LABELLED_DOCS[:4]))
    known_text = random_text(40, 100, ALPHABETS["aa"])
    unknown_text = random_text(41, 100, ALPHABETS["cc"])
    docs = documents(
        spark,
        [
            (1, known_text),
            (2, unknown_text),
            (3, f"{known_text} {unknown_text[:40]}"),
            (4, "abc"),
        ],
    )
    assert set(collect_predictions(model, docs).values()) == {("aa", 1.0)}
    assert sorted(
        row.doc_id for row in filter_by_language_confidence(docs, model).collect()
    ) == [1, 3, 4]


def test_handles_empty_training_and_prediction_inputs(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "text"), (2, "42")])
    empty_model = train_languages(empty_docs)
    assert collect_predictions(empty_model, docs) == {1: ("und", 0.0), 2: ("und", 0.0)}
    assert [
        row.doc_id for row in filter_by_language_confidence(docs, empty_model).collect()
    ] == [1]
    assert (
        collect_predictions(
            train_languages(documents(spark, LABELLED_DOCS)), empty_docs
        )
        == {}
    )
