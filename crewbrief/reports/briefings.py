"""Briefing reports: compliance, clearance, repeated failures, retakes and missing content."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    nullif,
    percentile_approx,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from crewbrief.codes import LearningStatus
from crewbrief.functions.outcomes import (
    requires_briefing,
    has_failed,
    has_passed,
    is_closed,
    is_enrolled,
    is_not_deleted,
)
from crewbrief.operators.lookups import (
    ARRIVAL_ORDER,
    RECENCY_ORDER,
    first_per_key,
    lookup,
)
from crewbrief.operators.ordering import number_rows
from crewbrief.operators.registries import with_job_type
from crewbrief.operators.rollup import aggregate_descendants
from crewbrief.operators.scope import with_road

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _with_crew(
    assignments: DataFrame, persons: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup(
        assignments,
        persons.select("personal_id", "pred_id", "podr_id"),
        ["personal_id"],
        how,
    )


def _count_outcomes_by(assignments: DataFrame, *keys: str) -> DataFrame:
    """Count assignments by outcome for each key. Pre-aggregating per person avoids skew in downstream joins."""
    return assignments.groupBy(*keys).agg(
        count("*").alias("n_assignments"),
        count_if(has_passed()).alias("n_passed"),
        count_if(has_failed()).alias("n_failed"),
        count_if(~is_closed() & is_enrolled()).alias("n_waiting"),
        count_if(~is_closed() & ~is_enrolled()).alias("n_unbriefed"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in names]


def briefing_register(
    assignments: DataFrame,
    persons: DataFrame,
    job_types: DataFrame,
    crews: DataFrame,
    enterprises: DataFrame,
    roads: DataFrame,
) -> DataFrame:
    """Return every assignment with its ``outcome`` and the names from its dimensions. Unmatched lookups give nulls."""
    dimensions = [
        (persons.select("personal_id", "fio", "pred_id", "podr_id"), ["personal_id"]),
        (
            crews.selectExpr("pred_id", "podr_id", "name AS crew_name"),
            ["pred_id", "podr_id"],
        ),
        (
            enterprises.selectExpr("pred_id", "dor_kod", "name AS enterprise_name"),
            ["pred_id"],
        ),
        (roads.selectExpr("dor_kod", "name AS road_name"), ["dor_kod"]),
        (
            job_types.selectExpr(
                "jp_id", "jpnum", "name AS job_name", "sdo_content_id"
            ),
            ["jp_id"],
        ),
    ]
    for dimension, join_keys in dimensions:
        assignments = lookup(assignments, dimension, join_keys)
    outcome = (
        when(has_passed(), "passed")
        .when(is_closed(), "failed")
        .when(is_enrolled(), "waiting")
        .when(requires_briefing(), "not_enrolled")
        .otherwise("no_content")
    )
    return assignments.withColumn("outcome", outcome).select(
        *(
            "jp_instructions_id",
            "work_date",
            "personal_id",
            "fio",
            "pred_id",
            "podr_id",
            "crew_name",
        ),
        *(
            "enterprise_name",
            "road_name",
            "jpnum",
            "job_name",
            "outcome",
            "sdo_evaluation",
            "sdo_time_end",
        ),
    )


def compliance(
    assignments: DataFrame, persons: DataFrame, enterprises: DataFrame
) -> DataFrame:
    """Roll up daily outcome counts and pass rates at each ``level``: enterprise, road and network."""
    count_columns = (
        "n_assignments",
        "n_passed",
        "n_failed",
        "n_waiting",
        "n_unbriefed",
    )
    per_person = _with_crew(
        _count_outcomes_by(assignments, "personal_id", "work_date"), persons, "left"
    )
    per_enterprise = per_person.groupBy("work_date", "pred_id").agg(
        *_sum_columns(*count_columns)
    )
    group_keys = ["work_date", "dor_kod", "pred_id"]
    level = when(grouping("dor_kod") == 1, "network").when(
        grouping("pred_id") == 1, "road"
    )
    return (
        with_road(per_enterprise, enterprises)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.otherwise("enterprise").alias("level"), *_sum_columns(*count_columns)
        )
        .select("level", *group_keys, *count_columns)
        .withColumn(
            "pass_rate", try_divide("n_passed", col("n_passed") + col("n_failed"))
        )
    )


def crew_clearance(
    assignments: DataFrame, persons: DataFrame, job_types: DataFrame
) -> DataFrame:
    """Check, per crew and day, whether everyone has passed each briefing that their work requires."""
    jobs_requiring_briefing = job_types.where(requires_briefing()).select("jp_id")
    per_person = (
        lookup(assignments, jobs_requiring_briefing, ["jp_id"], "left_semi")
        .groupBy("personal_id", "work_date", "jp_id")
        .agg(bool_or(has_passed()).alias("met"))
        .groupBy("personal_id", "work_date")
        .agg(count("*").alias("required"), count_if("met").alias("met"))
    )
    return (
        _with_crew(per_person, persons)
        .groupBy("pred_id", "podr_id", "work_date")
        .agg(
            count("*").alias("n_people"),
            F.sum("required").alias("n_required"),
            F.sum("met").alias("n_met"),
            count_if(col("met") < col("required")).alias("n_blocked"),
        )
        .withColumn("cleared", col("n_blocked") == 0)
    )


def repeat_failures(assignments: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive briefing days on which a person failed a briefing.

    Pre-aggregating limits the window to one row per person and day, however many assignments the person has.
    """
    person_window = Window.partitionBy("personal_id").orderBy("work_date")
    return (
        assignments.where(is_closed())
        .groupBy("personal_id", "work_date")
        .agg(count_if(has_failed()).alias("failed"))
        .withColumns(
            {
                "good_days_before": F.sum((col("failed") == 0).cast("int")).over(
                    person_window
                ),
                "is_latest": lead("work_date").over(person_window).isNull(),
            }
        )
        .where(col("failed") > 0)
        .groupBy("personal_id", "good_days_before")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            count("*").alias("n_days"),
            F.sum("failed").alias("n_failed"),
            bool_or("is_latest").alias("ongoing"),
        )
        .where(col("n_days") >= min_days)
        .drop("good_days_before")
    )


def retakes(results: DataFrame) -> DataFrame:
    """Summarize each enrolment's attempts, deduplicated by end time, and flag those that passed only on a retake."""
    finished = results.where(
        col("status").isin(LearningStatus.FAILED, LearningStatus.PASSED)
    ).dropna(subset="ended")
    attempt_keys = ["sdo_mmember_id", "ended"]
    attempts = first_per_key(
        finished.select(*attempt_keys, *RECENCY_ORDER, "status", "percentage"),
        attempt_keys,
        RECENCY_ORDER,
    )
    is_failed = col("status") == LearningStatus.FAILED
    first_pass_at = F.min(when(~is_failed, col("ended")))
    first_failure_at = F.min(when(is_failed, col("ended")))
    return attempts.groupBy("sdo_mmember_id").agg(
        count("*").alias("attempts"),
        count_if(is_failed).alias("failed_attempts"),
        F.max("percentage").alias("best_percentage"),
        first_pass_at.alias("first_pass_at"),
        coalesce(first_failure_at < first_pass_at, lit(False)).alias(
            "passed_on_retake"
        ),
    )


def content_gaps(items: DataFrame, job_types: DataFrame) -> DataFrame:
    """Return the job codes in use that have no briefing content, ranked by work item count."""
    item_details = items.select(
        "jp_instructions_id", *ARRIVAL_ORDER, "jpnum", "personid", "pred_id", "podr_id"
    )
    gaps = (
        with_job_type(first_per_key(item_details, ["jp_instructions_id"]), job_types)
        .where(~requires_briefing())
        .groupBy("jpnum", "jp_id")
        .agg(
            count("*").alias("n_items"),
            count_distinct(nullif("personid", lit(""))).alias("n_people"),
            count_distinct("pred_id", "podr_id").alias("n_crews"),
        )
    )
    numbered_gaps = number_rows(gaps, [desc("n_items"), "jpnum"], "place")
    ranks = numbered_gaps.groupBy("n_items").agg(
        (F.min("place") + 1).alias("demand_rank")
    )
    return lookup(numbered_gaps, ranks, ["n_items"]).select(
        *gaps.columns, "demand_rank"
    )


def hierarchy_rollup(
    enterprises: DataFrame,
    edges: DataFrame,
    staff: DataFrame,
    persons: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Roll up staff and outcome counts over each enterprise and its descendants, counting each unit once.

    ``edges`` point from parent to child. Counts are pre-aggregated per unit, so only those totals are propagated.
    """
    count_columns = ("n_assignments", "n_passed", "n_failed")
    per_person = _count_outcomes_by(assignments, "personal_id").join(
        persons, "personal_id"
    )
    outcomes = per_person.groupBy("pred_id").agg(*_sum_columns(*count_columns))
    headcounts = (
        staff.where(is_not_deleted())
        .groupBy("pred_id")
        .agg(count("*").alias("n_staff"))
    )
    enterprise_ids = enterprises.select("pred_id")
    units = enterprise_ids.join(headcounts, "pred_id", "full").join(
        outcomes, "pred_id", "full"
    )
    totals = aggregate_descendants(edges, units.withColumnRenamed("pred_id", "node"))
    return enterprise_ids.join(
        totals.withColumnsRenamed({"node": "pred_id", "n_nodes": "n_units"}), "pred_id"
    )


def estimate_people_briefed(
    assignments: DataFrame, persons: DataFrame, enterprises: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate the number of distinct people who passed on each road, per day and over a rolling window of ``days``.

    The rolling estimate is a union of the daily HLL sketches, so the assignments are scanned only once.
    """
    per_person = (
        assignments.where(has_passed()).groupBy("personal_id", "work_date").count()
    )
    daily_sketches = (
        with_road(_with_crew(per_person, persons), enterprises)
        .dropna(subset="dor_kod")
        .groupBy("dor_kod", "work_date")
        .agg(
            F.sum("count").alias("n_passed"),
            hll_sketch_agg("personal_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("dor_kod")
        .orderBy(unix_date("work_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "dor_kod",
        "work_date",
        "n_passed",
        hll_sketch_estimate("sketch").alias("people_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "people_week"
        ),
    )


def duration_quantiles(assignments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the briefing duration per job type."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "sdo_duration", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        assignments.where(is_closed() & (col("sdo_duration") > 0))
        .groupBy("jp_id")
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
