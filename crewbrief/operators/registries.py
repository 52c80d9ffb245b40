"""Get or create the persons and job types referenced by work items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from crewbrief import schemas
from crewbrief.operators.keys import dense_keys
from crewbrief.operators.lookups import (
    ARRIVAL_ORDER,
    first_per_key,
    last_per_key,
    lookup,
)
from crewbrief.sources.work_items import ITEM_FIELDS, REQUEST_KEYS


def deduplicate_items(items_df: DataFrame) -> DataFrame:
    """Remove duplicates from hourly polling, keeping the first occurrence of each distinct version of an item."""
    dedup_columns = [
        name
        for name in ("jp_instructions_id", *REQUEST_KEYS, *ITEM_FIELDS)
        if name in items_df.columns
    ]
    return first_per_key(items_df.select(*dedup_columns, *ARRIVAL_ORDER), dedup_columns)


def with_id_hash(persons: DataFrame) -> DataFrame:
    """Add ``id_hash``, an integer hash of the string ``person_id`` used for sorting and lookups."""
    return persons.withColumn("id_hash", xxhash64("person_id"))


def newest_persons(versions: DataFrame) -> DataFrame:
    """Return the latest version of each person. The only possible update sets ``sdo_person_id``, so non-null is newer."""
    return last_per_key(versions, schemas.PERSONS.keys, ["sdo_person_id"])


def build_new_persons(
    items_df: DataFrame, persons: DataFrame, max_id_df: DataFrame | None = None
) -> DataFrame:
    """Build registry rows for new persons, taking the key order and attributes from each person's first item.

    If ``max_id_df`` has the registry's maximum ``personal_id``, ``persons`` only needs those referenced by the items.
    """
    item_persons_df = items_df.select(
        col("personid").alias("person_id"),
        *ARRIVAL_ORDER,
        "pred_id",
        "podr_id",
        "displayname",
        "tpperson"
    )
    new_persons_df = first_per_key(item_persons_df, ["person_id"]).join(
        persons.select("person_id").distinct(), "person_id", "left_anti"
    )
    keyed_df = dense_keys(
        new_persons_df, persons if max_id_df is None else max_id_df, "personal_id"
    )
    return schemas.PERSONS.conform(
        keyed_df.withColumns({"fio": col("displayname"), "sdo_person_id": lit(None)})
    )


def build_new_job_types(items_df: DataFrame, job_types_df: DataFrame) -> DataFrame:
    """Build placeholder rows without briefing content for new job codes, assigning keys in order of first occurrence."""
    codes_df = first_per_key(items_df.select("jpnum", *ARRIVAL_ORDER), ["jpnum"])
    new_codes_df = codes_df.join(
        job_types_df.select("jpnum").distinct(), "jpnum", "left_anti"
    )
    defaults = {
        "name": "",
        "description": "",
        "sdo_content_id": None,
        "sdo_content_designer": None,
    }
    keyed_df = dense_keys(new_codes_df, job_types_df, "jp_id")
    return schemas.JOB_TYPES.conform(
        keyed_df.withColumns({name: lit(value) for name, value in defaults.items()})
    )


def with_person(items_df: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``personal_id`` and ``sdo_person_id``. Duplicate persons resolve to the oldest row."""
    lookup_df = persons.select(
        col("person_id").alias("personid"), "personal_id", "sdo_person_id"
    )
    return lookup(
        items_df, first_per_key(lookup_df, ["personid"], ["personal_id"]), ["personid"]
    )


def with_job_type(items_df: DataFrame, job_types_df: DataFrame) -> DataFrame:
    """Add ``jp_id``, ``name`` and ``sdo_content_id``. Duplicate job codes resolve to the oldest row."""
    lookup_df = job_types_df.select("jpnum", "jp_id", "name", "sdo_content_id")
    return lookup(items_df, first_per_key(lookup_df, ["jpnum"], ["jp_id"]), ["jpnum"])
