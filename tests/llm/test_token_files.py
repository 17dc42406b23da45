"""Tests that sequential and random-access reads of token files match the tokenizer's output for unsplit texts."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import run_corpus_sql, documents, random_text
from tests.support import assert_rows, make_df, shared_tables_path
from throngmeter.llm.addressable_codes import (
    CHUNK_BITS,
    MARKER_BYTES,
    encode_segment,
    segments,
    take_tokens,
)
from throngmeter.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_tokens,
    run_token_files,
    lookup_tokens,
    write_tokens,
)
from throngmeter.llm.tokenizing import Encoder, token_sizes
from throngmeter.schemas import LONG, schema

TEXT_FRAGMENTS = [
    *"aZ7é日😀.,!'  \n\n\t\r\x00\x1c\x85\xa0 　́",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_unsplit(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def expected_token_rows(docs):
    start = 0
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for (doc_id, _), ids in zip(
        docs, encode_unsplit(tokenizer, [text for _, text in docs])
    ):
        yield doc_id, start, len(ids) + 1, np.array([*ids, 0], "<u4").tobytes()
        start += len(ids) + 1


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_unsplit_tokenization(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, token_sizes(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == encode_unsplit(tokenizer, texts)

    assert_encodings_match()


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, (1, 2, 1, 4, 8, 8, 8)])
@pytest.mark.parametrize("count", [1, 511, 512, 513, 5000])
def test_segments_round_trip_and_support_random_access(chunk_bits, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(1 << 32, size=count) >> rng.integers(33, size=count)
    encoded_segments = [
        encode_segment(pa.array([7]), np.array([count]), ids, chunk_bits, offset)
        for offset in (0, count)
    ]
    content = bytes(MARKER_BYTES).join(encoded_segments)
    assert [segment.decode().tolist() for _, segment in segments(content)] == [
        ids.tolist()
    ] * 2
    positions = rng.permutation(2 * count + 1)
    assert np.array_equal(
        take_tokens(content, positions), np.concatenate([ids, ids, [-1]])[positions]
    )


def test_rejects_corrupt_data_and_out_of_range_ids():
    segment = encode_segment(pa.array([1]), np.array([1]), np.array([5]), CHUNK_BITS)
    with pytest.raises(ValueError, match="damaged"):
        list(segments(segment + bytes(MARKER_BYTES) + b"garbage!"))
    with pytest.raises(ValueError, match="8 bits"):
        encode_segment(pa.array([1]), np.array([1]), np.array([256]), (8,))


def test_job_returns_offsets_and_checksums_for_all_documents(spark):
    sf_dir = shared_tables_path("sf0.01")
    expected = expected_token_rows(
        run_corpus_sql(sf_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    assert_rows(
        run_token_files(spark, sf_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    docs = [
        (None, "no id"),
        (-3, None),
        (1, ""),
        (2, "b"),
        (2, "b"),
        (2, "a"),
        (3, random_text(1, 200_000)),
    ]
    docs += [(doc_id, random_text(doc_id, 30)) for doc_id in range(10, 120)] + [
        (1 << 62, "last 😀")
    ]
    write_tokens(documents(session, docs), output_dir, get_tokenizer_path())
    expected = list(expected_token_rows(docs))
    assert_rows(
        [
            (*row[:3], bytes(row.ids))
            for row in read_tokens(session, output_dir).collect()
        ],
        expected,
    )

    token_ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    valid_positions = [*range(0, len(token_ids), 997), len(token_ids) - 1]
    positions = make_df(
        session,
        [(pos,) for pos in [*valid_positions, 0, -1, len(token_ids), None]],
        schema(position=LONG),
    )
    assert_rows(
        lookup_tokens(positions, output_dir),
        [(pos, token_ids[pos]) for pos in valid_positions],
    )
    first_file, *other_files = sorted((tmp_path / "out/tokens").glob("*.dac"))
    assert other_files and take_tokens(
        np.memmap(first_file, mode="r"), np.array([5, 1])
    ).tolist() == [token_ids[5], token_ids[1]]


def test_handles_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), get_tokenizer_path())
    assert read_tokens(spark, str(tmp_path)).isEmpty()
