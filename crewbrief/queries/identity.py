"""Identity resolution queries that match persons from work items against the staff table."""

from pyspark.sql import DataFrame, SparkSession

from crewbrief import schemas
from crewbrief.operators import fuzzy_names, identity
from crewbrief.queries.defaults import open_store


def _read_persons_and_staff(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    store = open_store(spark, data_dir, state_dir)
    return store.read(schemas.PERSONS), store.read(schemas.STAFF)


def identity_match(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return every pair of a person and a non-deleted staff row that match on id, or on crew and full name."""
    return identity.match_identities(
        *_read_persons_and_staff(spark, data_dir, state_dir)
    )


def fuzzy_identity_match(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """For each person without an exact match, find the crew member whose name is within an edit distance of two."""
    persons, staff = _read_persons_and_staff(spark, data_dir, state_dir)
    return fuzzy_names.match_nearest_staff(
        identity.unmatched_persons(persons, staff), staff
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Cluster persons by transitive id and name matches, to reveal duplicate records and name collisions."""
    return identity.identity_clusters(
        *_read_persons_and_staff(spark, data_dir, state_dir)
    )
