"""Find benchmark items in documents with a prefix-filtered set similarity join, using only DataFrame functions.

Each item is split into sliding windows of words, and each window is represented as a set of (shingle, offset) pairs.
A document span can contain ``needed`` of a window's ``m`` shingles only if it contains one of any ``m - needed + 1``
of them. Only that many are joined, choosing the rarest in the corpus, so a common phrase shared by thousands of items
and millions of documents generates no candidates (Chaudhuri et al. 2006; Xiao et al. 2008). The corpus is scanned
once, and the scan emits only the shingles that may be in the benchmark.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.text import ascii_lower
from throngmeter.llm.corpus import (
    keyed_texts,
    read_corpus_table,
    sanitize_text,
    anti_join_documents,
)
from throngmeter.llm.joins import broadcast_or_salted_join, with_bloom_filter_flag
from throngmeter.sources.scratch import materialize

#: Word separators: all ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def _word_ngrams(words: Column, width: Column) -> Column:
    """Return all n-grams of ``width`` words as strings, or an empty array if there are too few words."""
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, width)),
    )
    return F.when(F.size(words) >= width, ngrams).otherwise(F.array())


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with each window's ``length`` in words."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        _words(sanitize_text()).alias("words"),
    )
    with_length = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    ).filter("length > 0")
    windows = F.explode(_word_ngrams(F.col("words"), F.col("length")))
    return with_length.select("item_id", "length", windows.alias("window")).distinct()


def _window_tokens(
    item_windows: DataFrame, shingle_words: int, containment: Fraction
) -> DataFrame:
    """Explode each window by ``shingle`` and ``offset``, keeping its ``shingles`` and the count ``needed`` to match."""
    shingles = _word_ngrams(F.split("window", " "), F.col("width"))
    min_overlap = F.ceil(
        F.size("shingles").cast("bigint")
        * containment.numerator
        / containment.denominator
    )
    return (
        item_windows.select(
            "window", "length", F.least("length", F.lit(shingle_words)).alias("width")
        )
        .distinct()
        .withColumn("shingles", shingles)
        .withColumn("needed", min_overlap)
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
    )


def _scan_corpus(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find candidate occurrences of benchmark shingles. Every document gets a row, possibly with a null ``shingle``."""
    widths = sorted(row.width for row in tokens.select("width").distinct().collect())
    by_width = F.array(
        *(_word_ngrams(F.col("words"), F.lit(width)) for width in widths)
    ).cast("array<array<string>>")
    shingles = (
        keyed_texts(docs)
        .select("key", _words(F.col("text")).alias("words"))
        .select("key", F.size("words").alias("n_words"), by_width.alias("by_width"))
        .select("key", "n_words", F.explode_outer("by_width").alias("runs"))
        .select(
            "key", "n_words", F.posexplode_outer("runs").alias("position", "shingle")
        )
    )
    return (
        with_bloom_filter_flag(shingles, tokens, "shingle")
        .filter(F.col("sifted") | (F.coalesce("position", F.lit(0)) == 0))
        .select(
            "key",
            "n_words",
            "position",
            F.when(F.col("sifted"), F.col("shingle")).alias("shingle"),
        )
    )


def _select_prefix_tokens(tokens: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select enough of each window's rarest tokens that every match contains one, dropping those not in the corpus."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        tokens.join(frequencies, "shingle", "left")
        .withColumn("rarity", F.row_number().over(by_frequency))
        .filter(
            (F.col("rarity") <= F.size("shingles") - F.col("needed") + 1)
            & F.col("frequency").isNotNull()
        )
        .select("shingle", "offset", "window", "length", "shingles", "needed")
    )


def _verify_candidates(
    occurrences: DataFrame, prefixes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``start`` of every window-length document span that meets the window's overlap threshold."""
    context_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(-max_distance, max_distance)
    )
    nearby_shingles = F.collect_set(F.struct("position", "shingle")).over(
        context_window
    )
    with_context = occurrences.distinct().withColumn("nearby", nearby_shingles)
    start = F.col("start")
    overlap = F.size(
        F.filter("nearby", lambda x: F.get("shingles", x.position - start) == x.shingle)
    )
    return (
        broadcast_or_salted_join(with_context, prefixes, ["shingle"], "key")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(
            (F.col("n_words") >= F.col("length"))
            & (F.size("nearby") >= F.col("needed"))
        )
        .filter(start.between(0, F.col("n_words") - F.col("length")))
        .filter(overlap >= F.col("needed"))
        .select("key", "window", "length", "start")
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned corpus, its verified matches, and the item-to-window mapping."""
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "shingles need 1 to window_words words, and containment lies above 0 and up to 1"
        )
    item_windows = materialize(_item_windows(benchmark, window_words))
    tokens = materialize(
        _window_tokens(
            item_windows, shingle_words, Fraction(containment).limit_denominator()
        )
    )
    scanned = materialize(_scan_corpus(docs, tokens))
    occurrences = scanned.filter(F.col("shingle").isNotNull())
    prefixes = materialize(_select_prefix_tokens(tokens, occurrences))
    return (
        scanned,
        _verify_candidates(occurrences, prefixes, window_words - shingle_words),
        item_windows,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find the words in each document that match a window of the ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window has
    ``window_words`` words, or is the whole item if that is shorter. It matches a document span of the same length
    that has at least the fraction ``containment`` of its shingles at the same offsets: 1 requires an exact match,
    and lower values allow word substitutions.

    The result has ``doc_id``, ``n_words``, sorted zero-based ``hit_positions`` and sorted ``item_ids`` as strings.
    Duplicate documents produce one row, and duplicate items count once. Items without words have no windows. Items
    with a null id produce hits but are omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    scanned, matches, item_windows = _find_matches(
        docs, benchmark, window_words, shingle_words, containment
    )
    span_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    window_hits = matches.groupBy("key", "window").agg(
        F.flatten(F.collect_set(span_positions)).alias("positions")
    )
    hits = (
        broadcast_or_salted_join(
            materialize(window_hits), item_windows, ["window"], "key"
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("positions")))).alias(
                "hit_positions"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_columns = [
        F.coalesce(name, F.array()).alias(name)
        for name in ("hit_positions", "item_ids")
    ]
    word_counts = scanned.select("key", F.col("n_words").cast("bigint")).distinct()
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id", "n_words", *hit_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` would report no hits."""
    _, matches, _ = _find_matches(
        docs, benchmark, window_words, shingle_words, containment
    )
    return anti_join_documents(docs, materialize(matches.select("key").distinct()))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that match the benchmark, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
    )
