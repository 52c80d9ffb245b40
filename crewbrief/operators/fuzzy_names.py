"""Fuzzy-match persons to staff by name, within an edit distance of two, without a cross join.

Each staff name is split into parts. Two edits affect at most two parts, so for some pair of parts the
rest of the name appears unchanged in the person's name. That remainder is used as a blocking key: it
has no false negatives, and edit distance is computed only for the candidate pairs. Larger crews use
more parts, so the key covers more of the name and produces fewer false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    xxhash64,
)

from crewbrief.functions.names import normalize_name
from crewbrief.functions.outcomes import is_not_deleted
from crewbrief.operators.lookups import first_per_key, lookup, spread
from crewbrief.session import checkpoint

MAX_DISTANCE = 2
# Names are split into 3 parts for crews of up to 6,500, 6 for a million and 10 for 100 million.
_PARTS_EXPONENT = 1 / 8
_CREW_KEY = ["pred_id", "podr_id"]


def match_nearest_staff(
    persons: DataFrame, staff: DataFrame, min_parts: int = MAX_DISTANCE + 1
) -> DataFrame:
    """Return each person's closest non-deleted crew member, the edit ``distance`` and the number of tied matches."""
    normalized_persons = checkpoint(
        persons.select(
            "personal_id", *_CREW_KEY, normalize_name(col("fio")).alias("typed")
        ).where(col("typed") != "")
    )
    active_staff = staff.where(is_not_deleted())
    parts_per_crew = (
        active_staff.groupBy(*_CREW_KEY)
        .agg(
            greatest(lit(min_parts), ceil(count("*") ** _PARTS_EXPONENT))
            .cast("int")
            .alias("parts")
        )
        .join(normalized_persons.select(*_CREW_KEY).distinct(), _CREW_KEY)
    )
    full_name = normalize_name(concat_ws(" ", "name", "first_name", "last_name"))
    staff_names = (
        lookup(active_staff, parts_per_crew, _CREW_KEY, "inner")
        .groupBy(*_CREW_KEY, "parts", full_name.alias("spelling"))
        .agg(F.min("sotr_id").alias("sotr_id"), count("*").alias("namesakes"))
        .where(col("spelling") != "")
    )
    person_names = lookup(
        normalized_persons.select(*_CREW_KEY, "typed").distinct(),
        parts_per_crew,
        _CREW_KEY,
        "inner",
    )

    join_keys = [*_CREW_KEY, "remainder"]
    matches = (
        lookup(
            _deletion_signatures(person_names, "typed", (-1, 0, 1)),
            _deletion_signatures(staff_names, "spelling", (0,)),
            join_keys,
            "inner",
        )
        .withColumn("distance", levenshtein("typed", "spelling", MAX_DISTANCE))
        .where(col("distance") >= 0)
        .select(*_CREW_KEY, "typed", "distance", "sotr_id", "namesakes")
        .distinct()
        .groupBy(*_CREW_KEY, "typed", "distance")
        .agg(F.min("sotr_id").alias("sotr_id"), F.sum("namesakes").alias("n_nearest"))
    )
    best_matches = first_per_key(matches, [*_CREW_KEY, "typed"], ["distance"])
    return lookup(
        normalized_persons, best_matches, [*_CREW_KEY, "typed"], "inner"
    ).select("personal_id", "pred_id", "sotr_id", "distance", "n_nearest")


def _deletion_signatures(
    names: DataFrame, name_column: str, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Return one row for each way of deleting two parts from a name, with a hash of the remainder.

    ``length_deltas`` lists how many characters longer each deleted part may be than in the staff
    name. Part boundaries always refer to the staff name, whose length is derived from the deltas.
    """
    first_part = col("first_part")
    second_part = col("second_part")
    n_parts = col("parts")
    first_delta = col("first_growth")
    second_delta = col("second_growth")
    length = F.length(name_column) - first_delta - second_delta

    def get_offset(part: Column) -> Column:
        return floor(part.cast("bigint") * length / n_parts).cast("int")

    prefix = left(name_column, get_offset(first_part))
    middle = substr(
        name_column,
        get_offset(first_part + 1) + first_delta + 1,
        get_offset(second_part) - get_offset(first_part + 1),
    )
    suffix = right(name_column, length - get_offset(second_part + 1))
    return (
        spread(names, *_CREW_KEY, name_column)
        .withColumn("second_part", explode(sequence(lit(1), n_parts - 1)))
        .withColumn("first_part", explode(sequence(lit(0), second_part - 1)))
        .withColumn("first_growth", explode(lit(list(length_deltas))))
        .withColumn("second_growth", explode(lit(list(length_deltas))))
        .select(
            *names.columns,
            xxhash64(length, first_part, second_part, prefix, middle, suffix).alias(
                "remainder"
            )
        )
        .drop("parts")
        # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast these rows.
        .hint("merge")
    )
