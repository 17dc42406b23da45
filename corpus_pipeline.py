"""Pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. Every stage except the last filters rows and leaves their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from throngmeter.llm.corpus import read_corpus_table
from throngmeter.llm.decontamination import drop_contaminated
from throngmeter.llm.language_id import filter_by_language_confidence, train_languages
from throngmeter.llm.mixing import sample_mixture
from throngmeter.llm.near_duplicates import drop_near_duplicates
from throngmeter.llm.token_files import tokenize_corpus
from throngmeter.sources.scratch import scratch_scope, new_work_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus languages."""
    return filter_by_language_confidence(docs, train_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large sources, languages and topics."""
    return sample_mixture(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files under ``spark.checkpoint.dir``, and list where each document lies in them."""
    return tokenize_corpus(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet and then deleting its scratch data."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
