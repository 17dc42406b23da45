"""Deactivation risk model for active communities, trained on past deactivations."""

from __future__ import annotations

import functools
import time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import DAY_MS, WEEK_MS
from throngmeter.operators.periods import newest_ms
from throngmeter.plans.collector.responses import NOT_FOUND, with_outcome
from throngmeter.schemas import DOUBLE, LONG, schema
from throngmeter.session import run_concurrently
from throngmeter.sources import files
from throngmeter.sources.inputs import read_table_for_json_parsing, read_history
from throngmeter.sources.literals import create_df_from_rows
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import export_json, save

FOLDS = 5
REG_PARAM = 0.03
EVALUATION = schema(communities=LONG, vanished=LONG, held_out_auc=DOUBLE)


def risk_features(samples: DataFrame) -> DataFrame:
    """Build a ``features`` vector per ``community_id`` from its size, recent trends and site status flags."""
    age_ms = newest_ms(samples) - F.col("ts_ms")
    log_active = F.when(F.col("accounts_active") >= 0, F.log1p("accounts_active"))
    log_subscribers = F.when(F.col("subscribers") > 0, F.log("subscribers"))

    def recent_change(value: Column, lookback_ms: int) -> Column:
        return F.avg(F.when(age_ms < lookback_ms, value)) - F.avg(
            F.when(age_ms >= lookback_ms, value)
        )

    # Bound the changes with tanh so outliers do not dominate the fit.
    features = [
        F.avg(log_active),
        F.avg(log_subscribers),
        F.tanh(2 * recent_change(log_active, WEEK_MS)),
        F.tanh(2 * recent_change(log_active, 3 * DAY_MS)),
        F.tanh(20 * recent_change(log_subscribers, WEEK_MS)),
        F.avg(F.when(age_ms < WEEK_MS, F.col("quarantine").cast("int"))),
        F.avg(F.col("public_traffic").cast("int")),
        F.tanh(F.min(age_ms) / WEEK_MS),
    ]
    vector = array_to_vector(
        F.array(*(F.coalesce(feature, F.lit(0)) for feature in features))
    )
    return samples.groupBy("community_id").agg(vector.alias("features"))


def with_risk(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Score rows from :func:`risk_features` with a fitted or loaded model, adding a ``risk`` column."""
    return model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("risk")
    )


def load_risk_model(spark: SparkSession, output: str) -> LogisticRegressionModel:
    """Load the latest model that :func:`deactivation_risk` saved under ``output``."""
    if not (versions := files.children(spark, f"{output}/model")):
        raise FileNotFoundError(f"no model has been saved under {output}")
    return LogisticRegressionModel.load(f"{output}/model/{versions[-1]}")


def _fit(examples: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(family="binomial", regParam=REG_PARAM, tol=1e-4).fit(
        examples
    )


def _count_labels(label_counts: list[Row]) -> tuple[int, int]:
    """Return the total number of communities and the number with a positive label."""
    return sum(row["count"] for row in label_counts), sum(
        row["count"] * row.label for row in label_counts
    )


def deactivation_risk(
    samples: DataFrame, communities: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Return the ``risk`` of each active, sampled community, with a ``vanished`` label derived from ``responses``.

    Each risk is an out-of-fold logistic regression prediction, so the community's own label cannot leak. Writes the
    ``scores``, their ``evaluation`` and a ``model`` fitted on all communities for later use under ``output``.
    """
    spark = samples.sparkSession
    not_found_names = (
        with_outcome(responses)
        .filter(F.col("outcome") == NOT_FOUND)
        .select("name")
        .distinct()
    )
    examples = materialize(
        communities.filter("is_active")
        .join(risk_features(samples), "community_id")
        .join(not_found_names.withColumn("label", F.lit(1)), "name", "left")
        .fillna({"label": 0})
        .withColumn("fold", F.pmod(F.xxhash64("community_id"), F.lit(FOLDS)))
    )
    label_counts = examples.groupBy("fold", "label").count().collect()

    def score_fold(fold: int) -> DataFrame:
        holdout = examples.filter(F.col("fold") == fold)
        train_total, train_positives = _count_labels(
            [row for row in label_counts if row.fold != fold]
        )
        if 0 < train_positives < train_total:
            return with_risk(_fit(examples.filter(F.col("fold") != fold)), holdout)
        # A classifier needs both classes, so fall back to Laplace smoothing (the rule of succession).
        return holdout.withColumn(
            "risk", F.lit((train_positives + 1) / (train_total + 2))
        )

    def save_model() -> None:
        if label_counts:
            staging_folder = files.ManagedFolder(spark, f"{output}/_drafts", "model")
            _fit(examples).save(staging_folder.path)
            staging_folder.publish_as(f"{output}/model/saved={time.time_ns()}")

    *folds, _ = run_concurrently(
        spark,
        *(functools.partial(score_fold, fold) for fold in range(FOLDS)),
        save_model,
    )
    scored = functools.reduce(DataFrame.unionByName, folds)
    scores = save(
        scored.select("community_id", "name", "label", "risk"), f"{output}/scores"
    )
    total, positives = _count_labels(label_counts)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(scores) if 0 < positives < total else None
    export_json(
        create_df_from_rows(spark, [(total, positives, auc)], EVALUATION),
        f"{output}/evaluation",
    )
    return scores.select(
        "community_id", "name", (F.col("label") == 1).alias("vanished"), "risk"
    )


def run_deactivation_risk(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on the history to predict each active community's deactivation risk."""
    responses = read_table_for_json_parsing(spark, folder)
    return deactivation_risk(
        *read_history(spark, folder),
        responses,
        output or new_work_folder(spark, "deactivation-risk"),
    )
