"""Tests for the sharded backoff automaton, using an in-memory n-gram model as the reference."""

from __future__ import annotations

import math
import random
import subprocess
import sys
import zlib
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.support import run_corpus_sql, documents, random_text, tokens
from tests.support import assert_rows, shared_tables_path
from throngmeter.llm import language_model
from throngmeter.llm.backoff import Smoothing
from throngmeter.llm.language_model import run_language_model, score_texts


def events(text, order):
    """Yield each token with its contexts, shortest first. ``None`` marks the start and end of the text."""
    words = [None, *tokens(text), None]
    for i in range(1, len(words)):
        yield words[i], [
            tuple(words[i - size : i]) for size in range(1, min(order - 1, i) + 1)
        ]


def expected_scores(docs, is_held_out, order=3):
    unigrams, context_counts, ngrams, (strength, growth) = (
        Counter(),
        Counter(),
        Counter(),
        Smoothing(),
    )
    for word, contexts in (
        event
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for event in events(text, order)
    ):
        unigrams[word] += 1
        context_counts.update(contexts)
        ngrams.update((context, word) for context in contexts)
    total = unigrams.total()
    for doc_id, text in docs:
        doc_events, base_score, score = list(events(text, order)), 0.0, 0.0
        for word, contexts in doc_events:
            probability = (unigrams[word] + 1) / (total + len(unigrams) + 1)
            base_score += math.log10(probability)
            for context in filter(context_counts.get, contexts):
                pseudocount = strength * context_counts[context] ** growth
                probability = (ngrams[context, word] + pseudocount * probability) / (
                    context_counts[context] + pseudocount
                )
            score += math.log10(probability)
        yield doc_id, is_held_out(doc_id), len(doc_events), sum(
            word in unigrams for word, _ in doc_events
        ), total, base_score, score


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(spark):
    sf_dir = shared_tables_path("sf0.001")
    docs = run_corpus_sql(sf_dir, "SELECT doc_id, text FROM documents")
    rows = run_language_model(spark, sf_dir).collect()
    assert_rows(
        rows,
        expected_scores(docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2),
    )
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.7 * len(gains)


@pytest.mark.parametrize(("order", "max_fan_out"), [(2, 100), (3, 4), (5, 3)])
def test_handles_edge_case_rows_across_blocks_shards_and_relays(
    large_spark, order, max_fan_out
):
    rng = random.Random(order)
    docs = [
        (doc_id, " ".join(rng.choices(["a", "B", "b", "é", "É"], k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    docs += [
        (80, None),
        (81, ""),
        (82, " \t"),
        (83, "new\x0bwords"),
        (None, "a b"),
        (84, random_text(1, 20_000)),
        *docs[:3],
    ]
    options = {"block_bytes": 900, "shard_keys": 3000, "max_fan_out": max_fan_out}
    result = score_texts(
        documents(large_spark, docs), F.col("doc_id") % 3 == 2, order, **options
    )
    assert_rows(
        result,
        expected_scores(
            docs, lambda doc_id: doc_id is not None and doc_id % 3 == 2, order
        ),
    )


def test_text_probabilities_sum_to_one(spark):
    texts = [" ".join(format(code, "b")[1:]) for code in range(1, 1 << 12)]
    docs = [(0, "0 0"), (0, "0"), *[(0, "")] * 6, *enumerate(texts, 1)]
    result = score_texts(documents(spark, docs), F.col("doc_id") > 0).filter("held_out")
    assert 0.9999 < result.agg(F.sum(F.pow(10.0, "score"))).first()[0] <= 1


def test_handles_empty_training_and_scoring_inputs(spark):
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_texts(documents(spark, []), F.lit(False)).isEmpty()


def test_executor_classes_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps([language_model._Model, language_model._ShardRouter])
    unpickle_script = "import pickle, sys; sys.modules['throngmeter'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
