"""Sample a corpus to match target shares using iterative proportional fitting, or raking (Deming and Stephan 1940).

Tokens are summed per *cell*, a combination of source, language and topic. Cell weights are then fitted to each
marginal in turn until convergence, and every document is sampled with its cell's probability. Only DataFrame
functions are used. Raking operates on one row per cell, so its cost scales with the number of labels, not documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.columns import optimization_barrier
from throngmeter.llm.corpus import document_key, read_corpus_table, sanitize_text
from throngmeter.llm.joins import broadcast_or_salted_join
from throngmeter.operators.sizes import is_broadcastable, repartition_if_small
from throngmeter.sources.scratch import materialize

DIMENSIONS = ("source", "lang", "topic")
#: Target shares for a dimension's values, or an exponent for their current shares (1 is unchanged, 0 is uniform).
Target = Mapping[str | None, float] | float
SQUARE_ROOTS: Mapping[str, Target] = dict.fromkeys(DIMENSIONS, 0.5)
#: Minimum fraction of eligible tokens to sample, which limits how far a rare label can shrink the sample.
MIN_SHARE = 0.4
LEXICAL_TOPICS = 8
KEYWORD_BYTES = 7
SWEEPS_PER_CHECK = 5


def _target_shares(words: Column) -> Column:
    """Derive a fallback topic label from a MinHash of the long words, so similar vocabularies tend to share a topic."""
    min_hash = F.array_min(
        F.transform(
            words,
            lambda word: F.when(F.octet_length(word) >= KEYWORD_BYTES, F.hash(word)),
        )
    )
    return F.concat(
        F.lit("topic"),
        F.pmod(F.coalesce(min_hash, F.hash(words)), F.lit(LEXICAL_TOPICS)),
    )


def profile_documents(docs: DataFrame, topic: str | None = None) -> DataFrame:
    """Return each document's ``key``, ``source``, ``lang``, ``topic``, ``n_tokens`` and original ``row``.

    Tokens are split on whitespace. ``topic`` names the label column. If it is omitted, texts are hashed into
    ``LEXICAL_TOPICS`` buckets by vocabulary.
    """
    labels = {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "topic": F.col(topic) if topic else F.lit(None),
    }
    label_cols = [column.cast("string").alias(name) for name, column in labels.items()]
    words = F.array_remove(F.split(sanitize_text(), r"\s"), "").alias("words")
    tokenized = repartition_if_small(docs).select(
        document_key(docs).alias("key"), *label_cols, words, F.struct("*").alias("row")
    )
    if topic is None:
        tokenized = tokenized.withColumn("topic", _target_shares(F.col("words")))
    return tokenized.select(
        "key", *DIMENSIONS, F.size("words").cast("bigint").alias("n_tokens"), "row"
    )


def _shares(cells: DataFrame, dimension: str, target: Target) -> DataFrame:
    """Return each ``value`` of a dimension with its normalized target token share, ``<dimension>_share``."""
    values = (
        cells.groupBy(F.col(dimension).alias("value"))
        .agg(F.sum("tokens").alias("total"))
        .filter("total > 0")
    )
    if isinstance(target, Mapping):
        if any(share < 0 for share in target.values()):
            raise ValueError(f"a share of {dimension} is negative")
        by_value = {
            str(value): float(share)
            for value, share in target.items()
            if value is not None
        }
        shares = F.create_map(
            *(F.lit(part) for pair in by_value.items() for part in pair)
        ).cast("map<string, double>")
        raw_share = F.when(F.isnull("value"), float(target.get(None, 0))).otherwise(
            F.try_element_at(shares, "value")
        )
    else:
        raw_share = F.pow("total", float(target))
    share_sum = values.agg(F.sum(raw_share)).first()[0] or 1.0
    return values.select("value", (raw_share / share_sum).alias(f"{dimension}_share"))


def _cap_shares_by_supply(cells: DataFrame, dimension: str, budget: float) -> DataFrame:
    """Return each ``value`` of a dimension with ``granted``, its achievable share of a sample of ``budget`` tokens.

    Shares are capped by the available tokens, and the deficit is redistributed proportionally to the other values.
    """
    values = cells.groupBy(F.col(dimension).alias("value")).agg(
        F.max(f"{dimension}_share").alias("share"),
        (F.sum("supply") / budget).alias("most"),
    )
    scale, prev_capped_count = 1.0, 0
    while True:
        is_capped = F.col("share") * scale > F.col("most")
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("share"))),
        )
        capped_count, capped_share, uncapped_share = values.agg(*aggs).first()
        if capped_count <= prev_capped_count or not uncapped_share:
            allocated_share = F.when(is_capped, F.col("most")).otherwise(
                F.col("share") * scale
            )
            return values.select("value", allocated_share.alias("granted"))
        scale = max(scale, (1 - capped_share) / uncapped_share)
        prev_capped_count = capped_count


def _with_marginal(
    cells: DataFrame, dimension: str, is_small: bool, weight_cap: float
) -> DataFrame:
    """Add ``reached``, the marginal token share of the cell's ``dimension`` value under the current weights.

    Weights are clipped at ``weight_cap``, and ``free`` is the portion contributed by cells below the cap.

    A table small enough to broadcast is coalesced to one partition to avoid a shuffle at every step. Larger tables
    are aggregated and joined back, so that no single task receives all the cells of a large language or topic.
    """
    cell_share = F.least("weight", F.lit(weight_cap)) * F.col("tokens")
    sums = {
        "reached": F.sum(cell_share),
        "free": F.sum(F.when(F.col("weight") < weight_cap, cell_share)),
    }
    if is_small:
        window = Window.partitionBy(dimension)
        return cells.coalesce(1).withColumns(
            {name: total.over(window) for name, total in sums.items()}
        )
    keyed = materialize(
        cells.withColumns(
            {"value": F.struct(dimension), "cell": F.xxhash64(*DIMENSIONS)}
        )
    )
    marginal = materialize(
        keyed.groupBy("value").agg(*(total.alias(name) for name, total in sums.items()))
    )
    return broadcast_or_salted_join(keyed, marginal, ["value"], "cell").drop(
        "value", "cell"
    )


def _raking_sweep(
    cells: DataFrame, dimensions: list[str], is_small: bool, weight_cap: float
) -> DataFrame:
    """Scale the weights to match each marginal in turn. ``drift`` is a cell's largest relative marginal error."""
    cells = cells.withColumn("drift", F.lit(0.0))
    for dimension in dimensions:
        residual = F.col(f"{dimension}_share") - F.col("reached")
        # Only cells below the weight cap can contribute more tokens.
        adjustment = F.try_divide(
            residual, F.when(residual > 0, F.col("free")).otherwise(F.col("reached"))
        )
        weight = F.col("weight") * (1 + F.coalesce(adjustment, F.lit(0.0)))
        drift = F.greatest("drift", F.abs(F.try_divide(residual, "reached")))
        with_marginal = _with_marginal(cells, dimension, is_small, weight_cap)
        cells = with_marginal.withColumns({"weight": weight, "drift": drift}).drop(
            "reached", "free"
        )
    return cells


def _allocate_token_budget(
    totals: DataFrame,
    targets: Mapping[str, Target],
    min_share: float,
    max_tokens: int | None,
) -> tuple[DataFrame, float]:
    """Return the cells with their target shares, ``shortfall`` and initial ``weight``, along with the token budget."""

    def join_shares(cells: DataFrame, shares: DataFrame, dimension: str) -> DataFrame:
        return cells.join(
            shares, F.col(dimension).eqNullSafe(F.col("value")), "left"
        ).drop("value")

    cells = totals
    for dimension, target in targets.items():
        cells = join_shares(cells, _shares(totals, dimension, target), dimension)
    is_eligible = F.lit(True)
    for dimension in targets:
        is_eligible &= F.col(f"{dimension}_share") > 0
    cells = cell_targets = materialize(
        cells.withColumn("supply", F.when(is_eligible, F.col("tokens")).otherwise(0))
    )
    available_tokens = cell_targets.agg(F.sum("supply")).first()[0] or 0
    budget = min(
        min_share * available_tokens, math.inf if max_tokens is None else max_tokens
    )
    cells = cells.withColumn("shortfall", F.lit(0.0))
    for dimension in targets if budget else ():
        share_col = f"{dimension}_share"
        shortfall = F.greatest("shortfall", 1 - F.try_divide("granted", share_col))
        cells = join_shares(
            cells, _cap_shares_by_supply(cell_targets, dimension, budget), dimension
        )
        cells = cells.withColumns(
            {"shortfall": shortfall, share_col: F.col("granted")}
        ).drop("granted")
    # An infinite weight keeps cells with a shortfall at the weight cap regardless of later scaling.
    weight = F.when(F.col("shortfall") > 0, math.inf).otherwise(
        1 / (available_tokens or 1)
    )
    return (
        cells.withColumn("weight", F.when(is_eligible, weight).otherwise(0.0)).drop(
            "supply"
        ),
        budget,
    )


def rake(
    profile: DataFrame,
    targets: Mapping[str, Target] = SQUARE_ROOTS,
    max_tokens: int | None = None,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return ``tokens``, ``probability``, ``converged`` and ``shortfall`` per cell of :func:`profile_documents` output.

    The probabilities give the largest sample without replacement, up to ``max_tokens``, that meets ``targets`` in
    expectation. Null is treated as a regular value. Values that are missing from a target or have no tokens get
    probability 0, and the remaining shares are normalized to sum to 1.

    Only ``max_tokens`` can reduce the sample below ``min_share`` of the tokens eligible under the targets. Cells too
    small for that budget get probability 1, and the rest are raked to compensate. If a dimension value has too few
    tokens overall, ``shortfall`` is the unmet fraction of its share; each cell reports the maximum over its values.
    With a ``min_share`` of 0 there is no shortfall, and the rarest value determines the sample size.

    Conflicting targets leave ``converged`` false after ``max_sweeps``. The last dimension and the budget are then met
    as closely as the cells at probability 1 allow.
    """
    if not targets or set(targets) - set(DIMENSIONS):
        raise ValueError(f"targets are given for some of {DIMENSIONS}")
    if not 0 <= min_share <= 1:
        raise ValueError("min_share lies between 0 and 1")
    totals = materialize(
        profile.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    )
    cells, budget = _allocate_token_budget(totals, targets, min_share, max_tokens)
    is_small = is_broadcastable(totals)
    weight_cap = 1 / budget if budget else math.inf
    weight = F.least("weight", F.lit(weight_cap))
    for sweep in range(1, max(max_sweeps, 1) + 1):
        cells = _raking_sweep(cells, list(targets), is_small, weight_cap)
        if sweep % SWEEPS_PER_CHECK == 0 or sweep >= max_sweeps:
            cells = materialize(cells)
            max_drift, max_weight = cells.agg(F.max("drift"), F.max(weight)).first()
            if converged := (max_drift or 0.0) <= tolerance:
                break
    probability = weight / (max_weight or 1.0)
    if max_tokens is not None:
        probability = F.least(probability, weight * max_tokens)
    result_cols = (
        probability.alias("probability"),
        F.lit(converged).alias("converged"),
        "shortfall",
    )
    return cells.select(*DIMENSIONS, "tokens", *result_cols)


def _draw_sample(profile: DataFrame, seed: int, **rake_kwargs) -> DataFrame:
    cell = F.struct(*DIMENSIONS)
    cells = materialize(
        rake(profile, **rake_kwargs).select(
            cell.alias("cell"), "probability", "converged", "shortfall"
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / (1 << 53)
    plan = broadcast_or_salted_join(
        profile.withColumn("cell", optimization_barrier(cell)), cells, ["cell"], "key"
    ).drop("cell")
    return plan.withColumn("sampled", uniform_hash < F.col("probability"))


def mixture_plan(
    docs: DataFrame, topic: str | None = None, seed: int = 0, **rake_kwargs
) -> DataFrame:
    """Return each row's ``doc_id``, profile, calibrated ``probability``, ``shortfall`` and ``sampled`` flag.

    ``docs`` must also have ``source`` and ``lang`` columns, and ``rake_kwargs`` is passed to :func:`rake`. Sampling
    is deterministic, using a hash of the seed, id and text. Duplicates of a document all count toward the token
    totals and get the same sampling decision.
    """
    plan = _draw_sample(
        materialize(profile_documents(docs, topic).drop("row")), seed, **rake_kwargs
    )
    return plan.select("key.doc_id", *plan.drop("key").columns)


def sample_mixture(
    docs: DataFrame, topic: str | None = None, seed: int = 0, **rake_kwargs
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`mixture_plan` samples. The input is scanned twice to avoid a shuffle."""
    return (
        _draw_sample(profile_documents(docs, topic), seed, **rake_kwargs)
        .filter("sampled")
        .select("row.*")
    )


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a sample with source, language and topic token shares proportional to the square roots of current shares."""
    return mixture_plan(read_corpus_table(spark, folder, "documents"))
