"""Predict the risk of failing a briefing from historical outcomes by job type, crew and person.

The log-odds of failure are an intercept plus one regularized effect per factor. The model is stored
as a table with one row per job type, crew and person, so training uses aggregations and scoring uses
joins, regardless of the number of people. Unseen factor levels have zero effect.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from crewbrief import schemas
from crewbrief.functions.outcomes import has_failed, is_closed, is_enrolled
from crewbrief.models.logistic import damp_step, sigmoid
from crewbrief.operators.lookups import lookup, union_all
from crewbrief.session import checkpoint
from crewbrief.sources.store import Store

# Precision of the normal prior on each factor's effects, ordered from coarsest factor to finest.
PRIORS = {"job_type": 3.0, "crew": 12.0, "person": 1.5}
_INTERCEPT = "intercept"
# Risk scores are rounded to this many decimals when computing ROC AUC.
_AUC_DECIMALS = 4


def _with_factors(df: DataFrame, persons: DataFrame) -> DataFrame:
    return lookup(
        df, persons.select("personal_id", "pred_id", "podr_id"), ["personal_id"]
    ).selectExpr(
        "* EXCEPT (jp_id, pred_id, podr_id, personal_id)",
        "CAST(jp_id AS string) AS job_type",
        "concat_ws(':', pred_id, podr_id) AS crew",
        "CAST(personal_id AS string) AS person",
    )


def _add_effect(df: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    effects = model.where(col("factor") == factor).select(
        col("level").alias(factor), "effect"
    )
    log_odds = col("log_odds") + coalesce("effect", lit(0.0))
    return lookup(df, effects, [factor]).withColumn("log_odds", log_odds).drop("effect")


def _newton_step(prior_precision: float) -> Column:
    risk = sigmoid(col("log_odds"))
    expected = col("n_closed") * risk
    return zeroifnull(
        damp_step(
            F.sum(col("n_failed") - expected)
            / (F.sum(expected * (1 - risk)) + prior_precision)
        )
    )


def train(assignments: DataFrame, persons: DataFrame) -> DataFrame:
    """Fit the model to the closed ``assignments``.

    Each factor is fitted to the residuals of the coarser ones. The intercept is recalibrated at the
    end so that the mean predicted risk matches the observed failure rate.
    """
    outcome_counts = (
        assignments.where(is_closed())
        .groupBy("personal_id", "jp_id")
        .agg(count("*").alias("n_closed"), count_if(has_failed()).alias("n_failed"))
    )
    features = checkpoint(_with_factors(outcome_counts, persons))
    n_closed, n_failed = (
        total or 0
        for total in features.agg(F.sum("n_closed"), F.sum("n_failed")).first()
    )
    base_log_odds = math.log((n_failed + 1) / (n_closed - n_failed + 1))
    features, effects = features.withColumn("log_odds", lit(base_log_odds)), []
    for factor, precision in PRIORS.items():
        by_level = features.groupBy(col(factor).alias("level"))
        effects.append(
            checkpoint(
                by_level.agg(
                    lit(factor).alias("factor"), _newton_step(precision).alias("effect")
                )
            )
        )
        features = _add_effect(features, effects[-1], factor)
    intercept = features.agg(
        lit(_INTERCEPT), lit(""), base_log_odds + _newton_step(1.0)
    ).toDF(*schemas.RISK_MODEL.columns)
    return union_all([intercept, *effects])


def score(model: DataFrame, assignments: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each assignment's predicted failure ``risk``, with the ``failed`` label if the outcome is known."""
    intercept = model.where(col("factor") == _INTERCEPT).agg(F.sum("effect")).scalar()
    features = _with_factors(assignments, persons).withColumn("log_odds", intercept)
    for factor in PRIORS:
        features = _add_effect(features, model, factor)
    label = when(is_closed(), has_failed().cast("int"))
    return features.select(
        "jp_instructions_id",
        sigmoid(col("log_odds")).alias("risk"),
        label.alias("failed"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for the predictions with a known outcome.

    ROC AUC is computed from a histogram of the risk scores with a fixed number of bins.
    """
    bins = (
        predictions.dropna(subset="failed")
        .groupBy(F.round("risk", _AUC_DECIMALS).alias("bin"))
        .agg(
            count("*").alias("n"),
            F.sum("failed").cast("double").alias("failed"),
            F.sum("risk").alias("risk"),
        )
        .withColumn("passed", col("n") - col("failed"))
    )
    concordant_pairs = aggregate(
        sort_array(collect_list(struct("bin", "failed", "passed"))),
        struct(lit(0.0).alias("pairs"), lit(0.0).alias("passed")),
        lambda acc, risk_bin: struct(
            (
                acc["pairs"]
                + risk_bin["failed"] * (acc["passed"] + risk_bin["passed"] / 2)
            ).alias("pairs"),
            (acc["passed"] + risk_bin["passed"]).alias("passed"),
        ),
    )["pairs"]
    return bins.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_held_out"),
        try_divide(concordant_pairs, F.sum("failed") * F.sum("passed")).alias("auc"),
        (F.sum("risk") / F.sum("n")).alias("mean_risk"),
        (F.sum("failed") / F.sum("n")).alias("failure_rate"),
    )


def train_and_score(store: Store, first_scored_day: date) -> DataFrame:
    """Train on the days before ``first_scored_day`` and score the enrolled assignments from that day on.

    Writes the model to the store, along with its evaluation metrics on the scored rows that are closed.
    """
    assignments = store.read(schemas.ASSIGNMENTS)
    persons = store.read(schemas.PERSONS)
    is_upcoming = col("work_date") >= first_scored_day
    with store.transaction() as txn:
        txn.replace(schemas.RISK_MODEL, train(assignments.where(~is_upcoming), persons))
    predictions = checkpoint(
        score(
            store.read(schemas.RISK_MODEL),
            assignments.where(is_upcoming & is_enrolled()),
            persons,
        )
    )
    with store.transaction() as txn:
        txn.replace(
            schemas.RISK_QUALITY,
            quality(predictions).withColumn("scored_from", lit(first_scored_day)),
        )
    return predictions.drop("failed")
