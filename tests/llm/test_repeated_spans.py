"""Tests for repeated span removal, using a single sequential pass over all texts as the reference."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_corpus_sql, documents, random_text
from tests.support import assert_rows, shared_tables_path
from throngmeter.llm.repeated_spans import (
    SpanRule,
    hash_spans,
    remove_repeated_spans,
    run_repeated_spans,
)


def find_spans(sentences, rule):
    def is_long_enough(start, end):
        n_words = sum(map(len, sentences[start:end]))
        return n_words >= rule.long_words or (
            n_words >= rule.min_words and end - start >= rule.sentences
        )

    indices = range(len(sentences))
    forward = [
        next(((a, b + 1) for b in indices[a:] if is_long_enough(a, b + 1)), None)
        for a in indices
    ]
    backward = [
        next(((a, b + 1) for a in indices[b::-1] if is_long_enough(a, b + 1)), None)
        for b in indices
    ]
    return sorted({*forward, *backward} - {None})


def split_clauses(sentence, rule):
    words = re.findall(r"\S+\s*", sentence, re.ASCII)
    hashes = [xxhash.xxh3_64_intdigest(word.encode().strip()) for word in words]
    boundaries = {0, len(words)}
    if len(words) > rule.long_words:
        windows = (
            range(end - rule.clause_words, end)
            for end in range(rule.clause_words, len(words) + 1)
        )
        boundaries.update(min(window, key=hashes.__getitem__) for window in windows)
    return ["".join(words[start:end]) for start, end in pairwise(sorted(boundaries))]


def expected_span_removals(docs, rule):
    seen = set()
    for doc_id, text in sorted(docs):
        raw_sentences = re.findall(r"(?s)(?=\S).*?(?:[.!?]\s|\n|\Z)\s*", text, re.ASCII)
        clauses = [
            clause
            for sentence in raw_sentences
            for clause in split_clauses(sentence, rule)
        ]
        sentences, removed_indices = [
            clause.encode().split() for clause in clauses
        ], set()
        for start, end in find_spans(sentences, rule):
            if (
                words := tuple(
                    word for sentence in sentences[start:end] for word in sentence
                )
            ) in seen:
                removed_indices.update(range(start, end))
            seen.add(words)
        leading_whitespace = text[: len(text) - sum(map(len, clauses))]
        yield doc_id, leading_whitespace + "".join(
            clause for i, clause in enumerate(clauses) if i not in removed_indices
        )


def test_job_matches_single_pass_reference(spark):
    sf_dir = shared_tables_path("sf0.001")
    docs = run_corpus_sql(sf_dir, "SELECT doc_id, text FROM documents")
    rows = run_repeated_spans(spark, sf_dir).collect()
    assert_rows([row[:2] for row in rows], expected_span_removals(docs, SpanRule()))
    original_sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert all(
        row.bytes_removed == original_sizes[row.doc_id] - len(row.text.encode())
        for row in rows
    )
    assert 0 < sum(row.has_repeats for row in rows) < len(rows) / 3


@pytest.mark.parametrize("rule", [SpanRule(2, 4, 7), SpanRule(2, 3, 4, clause_words=2)])
def test_handles_dense_repeats_with_irregular_whitespace(large_spark, rule):
    rng = random.Random(0)
    words = ["a", "é", "b.", "c?", "x.y"]
    separators = [" ", " ", " ", "  ", "\n", " \r\n\t"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(40))
        )
        for _ in range(150)
    ]
    docs = [
        (doc_id, text[doc_id % 2 :] + "\n" * (doc_id % 3))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        remove_repeated_spans(documents(large_spark, docs), rule).drop("removed"),
        expected_span_removals(docs, rule),
    )


def test_removes_entire_passage_from_all_but_first_document(spark):
    passage = " ".join(
        f"{random_text(seed, size)}." for seed, size in enumerate([2, 15, 9, 14, 12, 1])
    )
    unpunctuated = random_text(9, 55)
    long_text = random_text(10, 60_000).replace("a ", "a. ")
    docs = [
        (None, f"Before. {passage}"),
        (2, f"Intro here. {passage} After."),
        (2, f"Intro here. {passage} After."),
        (3, f"{long_text}\n{passage}"),
        (4, f"{unpunctuated}\nbetween\n{unpunctuated}"),
        *[(5, "Yes. No. Yes. No.")] * 2,
        (6, "Yes. No. Yes. No."),
        (7, None),
        (8, ""),
    ]
    expected = [
        docs[0],
        *[(2, "Intro here. After.")] * 2,
        (3, f"{long_text}\n"),
        (4, f"{unpunctuated}\nbetween\n"),
        *docs[5:],
    ]
    assert_rows(remove_repeated_spans(documents(spark, docs)).drop("removed"), expected)


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.lists(st.integers(0, 40), min_size=4, max_size=4),
    st.sampled_from(["ab", "abcdefgh"]),
)
def test_fifty_unpunctuated_words_share_span_hash_in_any_context(seed, sizes, alphabet):
    passage = random_text(seed, 50, alphabet)
    contexts = [
        random_text(seed + 1 + i, size, alphabet) for i, size in enumerate(sizes)
    ]
    texts = pa.array(
        [
            f"{prefix} {passage} {suffix}"
            for prefix, suffix in (contexts[:2], contexts[2:])
        ]
    )
    left_hashes, right_hashes = (
        {span["hash"] for span in spans}
        for spans in hash_spans(texts, SpanRule()).to_pylist()
    )
    assert left_hashes & right_hashes


def test_removes_repeated_passage_from_unpunctuated_text(spark):
    passage = random_text(0, 200)
    prefix = random_text(1, 77)
    suffix = random_text(2, 50_000)
    docs = [
        (1, f"{random_text(3, 30)} {passage} {random_text(4, 30)}"),
        (2, f"{prefix} {passage} {suffix}"),
        (3, random_text(5, 500)),
    ]
    texts = dict(
        remove_repeated_spans(documents(spark, docs)).drop("removed").collect()
    )
    assert (texts[1], texts[3]) == (docs[0][1], docs[2][1])
    assert texts[2].startswith(prefix) and texts[2].endswith(suffix)
    assert (
        len(texts[2][len(prefix) : -len(suffix)].split()) < 2 * SpanRule().clause_words
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
