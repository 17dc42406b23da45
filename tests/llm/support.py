"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df
from throngmeter.schemas import LONG, TEXT, schema

DOCUMENTS = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)
BENCHMARK = schema(item_id=LONG, text=TEXT)
#: Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key words n_words position shingle window node root bucket signature weight count kept score held_out block shard"
    " topic cell probability spans removed bytes start value digest capture label lot size name a.b"
).split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to ``df`` to check that operators handle column name collisions."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition ``DOCUMENTS`` DataFrame with conflicting columns. Short rows are padded with nulls."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS).repartition(3))


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def tokens(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER_TABLE))


def run_corpus_sql(sf_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the corpus tables in ``sf_dir`` and return the rows."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "labels", "embeddings"):
        connection.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()
