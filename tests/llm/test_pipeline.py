"""Tests that each pipeline stage filters the expected documents and passes the rest through unchanged."""

from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import BENCHMARK, DOCUMENTS, documents, random_text
from tests.support import make_arrow_table
from throngmeter.sources.scratch import materialize


def write_corpus(output_dir, docs, items):
    pq.write_table(make_arrow_table(docs, DOCUMENTS), output_dir / "documents.parquet")
    pq.write_table(make_arrow_table(items, BENCHMARK), output_dir / "benchmark.parquet")
    return str(output_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    question = random_text(999, 20, "abcdefg")
    alphabets = {"aa": "abcdefg", "nn": "nopqrst"}
    labels = [
        ("aa" if doc_id % 3 else "nn", "hot" if doc_id % 4 else None)
        for doc_id in range(240)
    ]
    clean = [
        (doc_id, random_text(doc_id, 80, alphabets[label[0]]), *label)
        for doc_id, label in enumerate(labels)
    ]
    invalid = [(300, None, "aa"), (301, "", None), (302, "1234 !!", "nn")]
    duplicates = [clean[0], (310, clean[1][1], "aa"), (311, f"{clean[2][1]} cab", None)]
    contaminated = [(320, f"{random_text(320, 60, 'abcdefg')} {question}", "aa", "hot")]
    sf_dir = write_corpus(tmp_path, [], [(1, question)])
    docs = documents(spark, clean + invalid + duplicates + contaminated)

    input_rows, ids_by_stage = set(docs.collect()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        assert set(rows := docs.collect()) <= input_rows
        ids_by_stage.append(sorted(row.doc_id for row in rows))
    assert ids_by_stage[:3] == [
        sorted(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert 60 < len(ids_by_stage[3]) < len(clean) and sum(
        doc_id % 4 == 0 for doc_id in ids_by_stage[3]
    ) > 0.28 * len(ids_by_stage[3])
    token_index = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert [
        row.doc_id for row in token_index.orderBy("start").collect()
    ] == ids_by_stage[3]


def test_handles_empty_corpus(spark, tmp_path):
    token_index = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        token_index.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and token_index.isEmpty()
    )
