"""Feed quality reports: repeated items, poll coverage, outages, duplicate keys and date anomalies.

``replies`` are work feed rows as returned by ``decode_replies``. ``deduplicated_replies`` and ``items``
come from the deduplicated feed, and their ``copies`` column counts the original rows that each represents.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from crewbrief.functions import times
from crewbrief.functions.parsing import with_column_evaluated_once
from crewbrief.operators.lookups import ARRIVAL_ORDER, lookup
from crewbrief.operators.scope import with_road
from crewbrief.session import checkpoint
from crewbrief.sources import snapshots
from crewbrief.sources.snapshots import FORMS, FormSpec
from crewbrief.sources.work_items import REQUEST_KEYS, is_valid_reply, explode_items

# Sentinel group number for replies whose road is not in any active group.
NO_GROUP = 0


def item_sightings(items: DataFrame) -> DataFrame:
    """Return each work item's first occurrence, with its occurrence and version counts and first/last seen times."""
    occurrence = struct(*ARRIVAL_ORDER, *REQUEST_KEYS, "jpnum", "personid")
    versions = items.groupBy("jp_instructions_id", "jpnum", "personid").agg(
        F.min(occurrence).alias("first"),
        F.sum("copies").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        versions.groupBy("jp_instructions_id")
        .agg(
            F.min("first").alias("first"),
            F.sum("sightings").alias("sightings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count("*").alias("versions"),
        )
        .select(
            "jp_instructions_id",
            "first.*",
            "sightings",
            "first_seen",
            "last_seen",
            "versions",
        )
    )


def parse_date_texts(items: DataFrame) -> DataFrame:
    """Parse each distinct date string in the items, detect its wire format, and format it for both services.

    Items are pre-aggregated, so each string is parsed once per work date rather than once per item.
    """
    raw_date = col("targstartdate")
    parsed = col("parsed")
    date_mismatch_count = when(
        parsed.cast("date") != col("work_date"), col("n")
    ).otherwise(0)
    return (
        items.groupBy("targstartdate", "work_date")
        .agg(F.sum("copies").alias("n"))
        .withColumn("parsed", times.parse_wire_time(raw_date))
        .groupBy("targstartdate", "parsed")
        .agg(
            F.sum("n").alias("n_items"), F.sum(date_mismatch_count).alias("n_other_day")
        )
        .select(
            raw_date,
            when(parsed.isNotNull(), times.detect_wire_format(raw_date))
            .otherwise("invalid")
            .alias("pattern"),
            parsed,
            times.format_work_timestamp(parsed).alias("work_text"),
            times.format_learning_timestamp(parsed).alias("learning_text"),
            "n_items",
            "n_other_day",
        )
    )


def intake_summary(
    deduplicated_replies: DataFrame, enterprises: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count the crews polled and the replies and items received per road group and work date."""

    def sum_copies_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    memberships = lookup(
        enterprises.select("pred_id", "dor_kod"), groups, ["dor_kod"], "inner"
    )
    return (
        lookup(
            explode_items(deduplicated_replies, keep_empty=True),
            memberships,
            ["pred_id"],
        )
        .groupBy(coalesce("group_no", lit(NO_GROUP)).alias("group_no"), "work_date")
        .agg(
            count_distinct("pred_id", "podr_id").alias("crews_asked"),
            sum_copies_if(zeroifnull("pos") == 0).alias("n_replies"),
            sum_copies_if(~is_valid_reply()).alias("n_bad"),
            sum_copies_if(isnotnull("pos")).alias("items_received"),
            count_distinct(nullifzero("jp_instructions_id")).alias("distinct_items"),
        )
    )


def poll_coverage(
    replies: DataFrame, crews: DataFrame, work_dates: DataFrame
) -> DataFrame:
    """Compute poll coverage for every combination of ``crews`` and ``work_dates``, including those never polled.

    Gaps are measured within each hour and then between hours, which bounds each window partition to one
    hour's distinct timestamps or one crew's distinct hours.
    """
    valid_reply_at = when(col("good"), col("fetched_at"))
    within_hour_window = Window.partitionBy(*REQUEST_KEYS, "hour").orderBy("fetched_at")
    across_hours_window = Window.partitionBy(*REQUEST_KEYS).orderBy("hour")

    def seconds_since_previous(
        current: Column, previous: Column, window: WindowSpec
    ) -> Column:
        return times.seconds_between(
            F.max(previous).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            current,
        )

    coverage = (
        replies.groupBy(*REQUEST_KEYS, "fetched_at")
        .agg(count("*").alias("n"), bool_or(is_valid_reply()).alias("good"))
        .withColumn("hour", times.hour_start(col("fetched_at")))
        .withColumn(
            "gap",
            seconds_since_previous(valid_reply_at, valid_reply_at, within_hour_window),
        )
        .groupBy(*REQUEST_KEYS, "hour")
        .agg(
            F.sum("n").alias("n"),
            F.min(valid_reply_at).alias("first"),
            F.max(valid_reply_at).alias("last"),
            F.max("gap").alias("gap"),
        )
        .withColumn(
            "gap",
            greatest(
                "gap",
                seconds_since_previous(col("first"), col("last"), across_hours_window),
            ),
        )
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.sum("n").alias("n_replies"),
            count("last").alias("good_hours"),
            F.max("last").alias("last_good"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )
    # collect_set is safe here: its size is bounded by the number of calendar days, not by the feed volume.
    distinct_dates = work_dates.agg(collect_set("work_date")).scalar()
    expected = crews.select(
        "pred_id", "podr_id", distinct_dates.alias("days")
    ).withColumn("work_date", explode("days"))
    return (
        expected.drop("days")
        .join(coverage, list(REQUEST_KEYS), "left")
        .fillna(0, ["n_replies", "good_hours"])
    )


def outages(replies: DataFrame, enterprises: DataFrame) -> DataFrame:
    """Find each period of consecutive hours in which more than half of a road's replies per hour were invalid."""
    per_crew = replies.groupBy(
        "pred_id", "podr_id", times.hour_start(col("fetched_at")).alias("hour")
    ).agg(count("*").alias("n_replies"), count("problem").alias("n_bad"))
    per_crew = checkpoint(with_road(per_crew, enterprises).dropna(subset="dor_kod"))
    road_window = Window.partitionBy("dor_kod").orderBy("hour")
    continues_outage = times.seconds_between(
        lag("hour").over(road_window), col("hour")
    ).eqNullSafe(3600)
    outage_hours = (
        per_crew.groupBy("dor_kod", "hour")
        .agg((2 * F.sum("n_bad") > F.sum("n_replies")).alias("down"))
        .where("down")
        .withColumn("start", when(~continues_outage, col("hour")))
        .select("dor_kod", "hour", F.max("start").over(road_window).alias("started"))
    )
    return (
        lookup(per_crew, outage_hours, ["dor_kod", "hour"], "inner")
        .groupBy("dor_kod", "started")
        .agg(
            times.add_seconds(F.max("hour"), 3600).alias("ended"),
            F.sum("n_replies").alias("n_replies"),
            F.sum("n_bad").alias("n_bad"),
            count_distinct(when(col("n_bad") > 0, col("pred_id")), "podr_id").alias(
                "n_crews"
            ),
        )
    )


def snapshot_duplicates(decoded_rows: DataFrame) -> DataFrame:
    """Return the duplicate keys within each snapshot, whether their rows conflict, and which row takes precedence."""

    def get_string_values(form: FormSpec) -> Column:
        string_indices = (
            index
            for index in range(len(form.fields))
            if index not in form.integer_types
        )
        is_deleted = snapshots.typed_fields(form)["is_deleted"].cast("string")
        return array(
            is_deleted, *(get("field_values", index) for index in string_indices)
        )

    # The key fields come first in every form.
    key_values = F.slice(
        "numbers",
        1,
        snapshots.case_by_form(FORMS, lambda form: lit(len(form.table.keys))),
    )
    latest_arrival = F.max(struct(*ARRIVAL_ORDER))
    valid_rows = decoded_rows.where(snapshots.is_valid_row())
    return (
        with_column_evaluated_once(
            valid_rows,
            "content",
            struct("numbers", snapshots.case_by_form(FORMS, get_string_values)),
        )
        .withColumn("row_key", array_join(key_values.cast("array<string>"), ":"))
        .groupBy("form_id", "fetched_at", "row_key")
        .agg(
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
            latest_arrival["seq"].alias("winner_seq"),
            latest_arrival["pos"].alias("winner_pos"),
        )
        .where(col("copies") > 1)
    )
