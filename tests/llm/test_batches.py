"""Tests that per-text results are independent of how texts are chunked."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import tokens
from throngmeter.llm.batches import chunks, split_words
from throngmeter.llm.minhash import Similarity
from throngmeter.llm.quality import passage_features
from throngmeter.llm.repeated_spans import SpanRule, hash_spans

TEXTS = st.lists(st.text("aAé. \n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=6)
SIMILARITY = Similarity(0.8, 2, 0.01)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_every_text_once(texts, chunk_bytes):
    batches = [
        texts[chunk_slice] for chunk_slice in chunks(pa.array(texts), chunk_bytes)
    ]
    assert all(batches) and sum(batches, []) == texts
    assert all(
        sum(len(text.encode()) for text in batch[:-1]) <= chunk_bytes
        for batch in batches
    )


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == [len(tokens(text)) for text in texts]
    assert words.vocabulary.take(words.ids).to_pylist() == tokens(" ".join(texts))


@settings(deadline=None)
@given(TEXTS)
@example(["", " "])
def test_sketches_spans_and_features_are_independent_of_batching(texts):
    batch = pa.array(["skipped", *texts])[1:]
    singletons = [pa.array([text]) for text in texts]
    for transform in (
        SIMILARITY.sketch,
        lambda chunk: hash_spans(chunk, SpanRule(2, 2, 3)),
    ):
        assert transform(batch).to_pylist() == [
            transform(text)[0].as_py() for text in singletons
        ]
    assert np.array_equal(
        passage_features(batch)[0],
        np.vstack([passage_features(text)[0] for text in singletons]),
    )
