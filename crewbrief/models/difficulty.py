"""Estimate briefing difficulty, adjusted for participant ability, using a Rasch model with standard normal priors.

A person of ability ``a`` passes a briefing of difficulty ``d`` with probability ``sigmoid(a - d)``.
The data is aggregated to one *cell* per person and job type, and neither abilities nor difficulties are
collected to the driver. Each iteration fits every person's ability given the current difficulties, and
then updates every difficulty with a quasi-Newton step.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lit,
    log,
    when,
    zeroifnull,
)

from crewbrief.functions.outcomes import has_passed, is_closed
from crewbrief.models.logistic import damp_step, sigmoid
from crewbrief.operators.lookups import lookup
from crewbrief.session import checkpoint, stage

_ABILITY_STEPS_PER_PASS = 3


def fit_difficulty(
    assignments: DataFrame, tolerance: float = 0.003, max_iterations: int = 300
) -> DataFrame:
    """Return each job type's closed and passed briefing counts, and its ``pass_probability`` at average ability.

    The fit converges, usually in three or four iterations, when every difficulty is within ``tolerance``
    of the optimum. This also bounds the relative error of the probability.
    """
    cells = checkpoint(
        assignments.where(is_closed())
        .groupBy("personal_id", "jp_id")
        .agg(
            count("*").alias("n_closed"),
            count_if(has_passed()).alias("n_passed"),
            lit(0.0).alias("ability"),
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n_closed", "n_passed")]
    smoothed_odds = (col("n_closed") - col("n_passed") + 2) / (col("n_passed") + 2)
    initial_state = dict.fromkeys(
        ("last_pull", "last_direction", "last_step"), lit(0.0)
    )
    estimates = (
        cells.groupBy("jp_id")
        .agg(*totals)
        .select("jp_id", log(smoothed_odds).alias("difficulty"))
    )
    estimates = estimates.withColumns(initial_state)

    for _ in range(max_iterations):
        cells = lookup(
            cells.drop("difficulty"),
            estimates.select("jp_id", "difficulty"),
            ["jp_id"],
            "inner",
        )
        cells = checkpoint(_fit_abilities(cells))
        jobs = stage(
            cells.groupBy("jp_id")
            .agg(*totals, *_job_derivatives())
            .join(estimates, "jp_id")
        )
        error, estimates = _update_difficulties(jobs)
        if error < tolerance:
            return jobs.select(
                "jp_id",
                "n_closed",
                "n_passed",
                sigmoid(-col("difficulty")).alias("pass_probability"),
            )
    raise ArithmeticError(
        f"difficulties may still be off by {error} after {max_iterations} passes"
    )


@cache
def _cell_derivatives() -> tuple[Column, Column]:
    """Return a cell's residual (observed minus expected passes) and its variance."""
    probability = sigmoid(col("ability") - col("difficulty"))
    return col("n_passed") - col("n_closed") * probability, col(
        "n_closed"
    ) * probability * (1 - probability)


def _fit_abilities(cells: DataFrame) -> DataFrame:
    """Update each ability with Newton steps in a single shuffle. A person has at most one cell per job type."""
    (residual, variance), person_window = _cell_derivatives(), Window.partitionBy(
        "personal_id"
    )
    gradient = F.sum(residual).over(person_window) - col("ability")
    curvature = F.sum(variance).over(person_window) + 1
    updated_ability = col("ability") + damp_step(gradient / curvature)
    for _ in range(_ABILITY_STEPS_PER_PASS):
        cells = cells.withColumn("ability", updated_ability)
    return cells.withColumns(
        {"ability_curvature": curvature, "ability_error": F.abs(gradient)}
    )


@cache
def _job_derivatives() -> tuple[Column, ...]:
    """Return aggregates for a difficulty's gradient (``pull``) and its curvature with the abilities profiled out.

    ``own_curvature`` applies when only this difficulty changes, ``joint_curvature`` when all shift together.
    """
    (residual, variance), ability_curvature = _cell_derivatives(), col(
        "ability_curvature"
    )
    return (
        (-F.sum(residual) - first("difficulty")).alias("pull"),
        (1 + F.sum(variance * (1 - variance / ability_curvature))).alias(
            "own_curvature"
        ),
        (1 + F.sum(variance / ability_curvature)).alias("joint_curvature"),
        F.max("ability_error").alias("ability_error"),
    )


def _update_difficulties(jobs: DataFrame) -> tuple[float, DataFrame]:
    """Return an upper bound on any difficulty's distance from the optimum, and the updated estimates.

    The search direction combines a joint Newton step for all difficulties with an individual step for each.
    The step size is adapted from the change in gradient over the last step (Barzilai and Borwein, 1988),
    which matters when a few people make some job types strongly coupled.
    """
    gradient = col("pull")
    own_curvature = col("own_curvature")
    joint_curvature = col("joint_curvature")
    own_step = gradient / own_curvature
    shift_weight = 1 - joint_curvature / own_curvature
    gradient_decrease = col("last_pull") - gradient
    joint_step = F.sum(gradient) / F.sum(joint_curvature)
    bb_denominator = F.sum(
        gradient_decrease * (col("last_direction") - own_step)
    ) - joint_step * F.sum(gradient_decrease * shift_weight)
    bb_numerator = F.sum(gradient_decrease * col("last_step"))
    error, shift, step_size = jobs.agg(
        zeroifnull(F.max(F.abs(gradient) / joint_curvature) + F.max("ability_error")),
        zeroifnull(joint_step),
        when(
            (bb_denominator > 0) & (bb_numerator > 0), bb_numerator / bb_denominator
        ).otherwise(1.0),
    ).first()

    direction = own_step + shift_weight * shift
    step = damp_step(direction * step_size)
    updated_columns = {
        "difficulty": col("difficulty") + step,
        "last_pull": gradient,
        "last_direction": direction,
        "last_step": step,
    }
    return error, jobs.withColumns(updated_columns).select("jp_id", *updated_columns)
