"""Master data queries: decode and merge snapshots, and report the resulting changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.functions import names
from crewbrief.functions.outcomes import is_not_deleted
from crewbrief.operators import graphs, logins, lookups, merge, scope
from crewbrief.plans import master_data, snapshot_poll
from crewbrief.queries.defaults import EXAMPLE_ENDPOINTS, RUN_TIME, open_run, open_store
from crewbrief.reports import feeds
from crewbrief.schemas import Table
from crewbrief.session import checkpoint
from crewbrief.sources import snapshots
from crewbrief.sources.database import Database
from crewbrief.sources.snapshots import FormSpec
from crewbrief.sources.store import Store
from crewbrief.sources.transport import Transport


def _read_decoded_pages(store: Store) -> DataFrame:
    return snapshots.decode_pages(store.read(schemas.MASTER_FEED))


def _read_form_rows(store: Store, form: FormSpec) -> DataFrame:
    return snapshots.read_form(store.read(schemas.MASTER_FEED), form)


def _read_staff(store: Store) -> DataFrame:
    return store.read(schemas.STAFF)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    table: Table = schemas.STAFF,
    database: Database | None = None,
) -> DataFrame:
    """Read a table with its declared schema, from ``database`` if given, otherwise from the file store."""
    df = (
        database.read(spark, table.name, table)
        if database
        else open_store(spark, data_dir, state_dir).read(table)
    )
    return df.select(*table.data_columns)


def form_decode(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return all snapshot rows, including invalid ones, with their form fields as strings."""
    store = open_store(spark, data_dir, state_dir)
    return (
        _read_decoded_pages(store)
        .where(col("pos").isNotNull())
        .select("seq", "pos", "form_id", "field_values")
    )


def form_project(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Project the valid rows of all six forms to their table schemas, with nulls for columns a form lacks."""
    store = open_store(spark, data_dir, state_dir)
    return snapshots.select_typed_rows(_read_decoded_pages(store)).drop("row_key")


def reject_rows(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the snapshot rows whose values cannot be cast to the column types."""
    store = open_store(spark, data_dir, state_dir)
    invalid_df = checkpoint(
        _read_decoded_pages(store).where(col("bad_field").isNotNull())
    )
    with store.transaction() as txn:
        txn.insert(
            schemas.QUARANTINE, snapshots.build_snapshot_quarantine_rows(invalid_df)
        )
    return snapshots.select_rejected_rows(invalid_df).drop("fetched_at")


def last_per_key(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate each snapshot of every form, keeping the last valid row received for each key."""
    store = open_store(spark, data_dir, state_dir)
    df = snapshots.select_typed_rows(_read_decoded_pages(store))
    return (
        lookups.last_per_key(df, ["table_name", "row_key", "fetched_at"])
        .select(*df.columns)
        .drop("row_key")
    )


def tombstone_flag(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the key and would-be deletion timestamp of each valid row in the four soft-delete forms."""
    store = open_store(spark, data_dir, state_dir)
    soft_delete_forms = tuple(form for form in snapshots.FORMS if form.soft_delete)
    df = snapshots.select_typed_rows(_read_decoded_pages(store), soft_delete_forms)
    return df.select(
        "table_name",
        "seq",
        "pos",
        "row_key",
        merge.deletion_timestamp(col("fetched_at")).alias("deleted"),
    )


def snapshot_duplicates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report the duplicate keys in each snapshot, whether their rows conflict, and which row is kept."""
    store = open_store(spark, data_dir, state_dir)
    return feeds.snapshot_duplicates(_read_decoded_pages(store))


def change_classify(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Dry-run the staff sync and classify the net change that pending snapshots make to each staff member."""
    store = open_store(spark, data_dir, state_dir)
    return merge.classify_changes(
        _read_staff(store), _read_form_rows(store, snapshots.STAFF), snapshots.STAFF
    )


def staff_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 staff history from snapshots, for point-in-time lookups of crew, position and name."""
    store = open_store(spark, data_dir, state_dir)
    steps = merge.replay_snapshots(
        [_read_staff(store)], _read_form_rows(store, snapshots.STAFF), snapshots.STAFF
    )
    return merge.build_version_history(_read_staff(store), steps, snapshots.STAFF)


def _merge(
    spark: SparkSession, data_dir: str, state_dir: str | None, form: FormSpec
) -> DataFrame:
    store = open_store(spark, data_dir, state_dir)
    master_data.merge_form(store, form)
    return store.read(form.table).select(*form.table.data_columns)


def merge_roads(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the roads, which have no audit timestamps and are never deleted."""
    return _merge(spark, data_dir, state_dir, snapshots.ROADS)


def merge_positions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge the job positions, with soft deletes and audit timestamps."""
    return _merge(spark, data_dir, state_dir, snapshots.POSITIONS)


def merge_enterprises(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge the enterprises, tracking changes to their road, type, group and names."""
    return _merge(spark, data_dir, state_dir, snapshots.ENTERPRISES)


def merge_crews(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge the crews, whose IDs are unique only within an enterprise."""
    return _merge(spark, data_dir, state_dir, snapshots.CREWS)


def merge_staff(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge the staff, assigning unique logins to new members and preserving existing logins and contacts."""
    return _merge(spark, data_dir, state_dir, snapshots.STAFF)


def merge_edges(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Insert new enterprise hierarchy edges. Existing edges are never deleted."""
    return _merge(spark, data_dir, state_dir, snapshots.EDGES)


def poll_master_data(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch the six forms, land them as size-limited pages for the sync, and report on all pages landed so far.

    ``endpoints`` specifies the server, credentials and page size. Without a ``transport``, the input
    feed is replayed instead of calling the service, and its fetch timestamps replace ``as_of``.
    """
    run = open_run(spark, data_dir, state_dir, as_of, endpoints, transport)
    snapshot_poll.poll_master_data(run)
    return snapshot_poll.page_report(snapshot_poll.landed_pages(run.store))


def sync_master_data(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run the nightly sync on all six tables and return row counts per snapshot."""
    store = open_store(spark, data_dir, state_dir)
    master_data.sync_master_data(store)
    return master_data.run_summary(store)


def sync_summary(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Dry-run the sync and return inserted, updated, unchanged, rejected and total row counts per table."""
    return master_data.preview_sync(open_store(spark, data_dir, state_dir))


def hierarchy_edges(store: Store) -> DataFrame:
    """Return the parent-child enterprise pairs from all snapshots, without deduplication."""
    return _read_form_rows(store, snapshots.EDGES).select(*schemas.EDGES.keys)


def hierarchy_closure(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the hierarchy's transitive closure: each ancestor-descendant pair with its shortest path length."""
    return graphs.closure(hierarchy_edges(open_store(spark, data_dir, state_dir)))


def enterprise_scope(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the enterprises in the declared sync scope, filtered by type and group."""
    in_scope_df = scope.filter_enterprises_in_scope(
        open_store(spark, data_dir, state_dir).read(schemas.ENTERPRISES)
    )
    return in_scope_df.select("pred_id", "dor_kod", "vd_id", "gr_id", "name")


def scoped_children(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the crews and staff of the enterprises in the declared sync scope."""
    store = open_store(spark, data_dir, state_dir)
    crews, staff = (
        store.read(table).select(
            lit(kind).alias("kind"),
            "pred_id",
            col(table.keys[-1]).alias("child_id"),
            "name",
            (~is_not_deleted()).alias("is_deleted"),
        )
        for kind, table in (("crew", schemas.CREWS), ("staff", schemas.STAFF))
    )
    return scope.filter_children_in_scope(
        crews.unionByName(staff), store.read(schemas.ENTERPRISES)
    ).select(*crews.columns)


def transliterate(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Transliterate each staff member's three name columns to the Latin alphabet."""
    store = open_store(spark, data_dir, state_dir)
    latin_cols = (
        names.transliterate(col(c)).alias(f"{c}_latin")
        for c in ("name", "first_name", "last_name")
    )
    return _read_staff(store).select(*schemas.STAFF.keys, *latin_cols)


def login_base(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compare each staff login with the base derived from the current name, to find logins based on former names."""
    store = open_store(spark, data_dir, state_dir)
    logins_df = _read_staff(store).select(
        *schemas.STAFF.keys, "login", names.login_base().alias("login_base")
    )
    return logins_df.withColumn("fits_name", logins.login_matches_base())


def unique_logins(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Assign the first available login to each stored staff member without one, earliest added first."""
    store = open_store(spark, data_dir, state_dir)
    staff = _read_staff(store)
    order_by = ["added", *schemas.STAFF.keys]
    missing_login_df = staff.where(col("login").isNull()).select(
        *order_by, names.login_base().alias("login_base")
    )
    return logins.assign_unique_logins(missing_login_df, staff, order_by).select(
        *schemas.STAFF.keys, "login_base", "login"
    )
