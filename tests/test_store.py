"""Tests that store commits are atomic and rewrite only the affected files."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from crewbrief import schemas
from crewbrief.operators import merge
from crewbrief.operators.ranges import compute_covering_ranges
from crewbrief.plans.maintenance import pack_tables
from crewbrief.schemas import ASSIGNMENTS, JOB_TYPES, PERSONS, STAFF
from crewbrief.sources import snapshots
from crewbrief.sources.parts import holds_changes, partition_value
from crewbrief.sources.store import Store
from tests.builders import (
    TODAY,
    YESTERDAY,
    make_df,
    page_body,
    staff_record,
    write_input_folder,
)
from tests.metrics import rows_moved
from tests.scenario import collect_rows


@pytest.fixture
def store(spark, tmp_path, state_dir):
    assignments = [
        {"jp_instructions_id": n, "work_date": day}
        for n, day in enumerate([YESTERDAY, TODAY, TODAY])
    ]
    return Store(
        spark,
        write_input_folder(
            tmp_path, assignments=assignments, persons=[{"personal_id": 1}]
        ),
        state_dir,
    )


def add_person(store, personal_id):
    with store.transaction() as txn:
        txn.append(
            PERSONS, make_df(store.spark, PERSONS, [{"personal_id": personal_id}])
        )


def test_rewrite_replaces_only_affected_date_partitions(spark, store):
    with store.transaction() as txn:
        txn.replace(ASSIGNMENTS, store.read(ASSIGNMENTS))
    store_v1 = store.at_version(1)
    rows = [
        {"jp_instructions_id": 1, "work_date": TODAY, "sdo_evaluation": 90},
        {"jp_instructions_id": 3, "work_date": date(2024, 1, 16)},
    ]
    with store.transaction() as txn:
        txn.rewrite(ASSIGNMENTS, make_df(spark, ASSIGNMENTS, rows))

    unchanged_parts = set(store.parts(ASSIGNMENTS)) & set(store_v1.parts(ASSIGNMENTS))
    assert [partition_value(part) for part in unchanged_parts] == ["2024-01-14"]
    assert collect_rows(store, ASSIGNMENTS, "jp_instructions_id sdo_evaluation") == [
        (0, None),
        (1, 90),
        (2, None),
        (3, None),
    ]
    assert collect_rows(store_v1, ASSIGNMENTS, "jp_instructions_id sdo_evaluation") == [
        (0, None),
        (1, None),
        (2, None),
    ]


def test_failed_transaction_commits_nothing(spark, store):
    failing_df = store.read(ASSIGNMENTS).withColumn("jp_id", raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"), store.transaction() as txn:
        txn.append(PERSONS, store.read(PERSONS))
        txn.replace(ASSIGNMENTS, failing_df)
        txn.mark("progress", 1)
    reopened = Store(spark, store.inputs.folder, store.folder)
    assert (
        reopened.version,
        reopened.mark("progress"),
        reopened.read(PERSONS).count(),
    ) == (0, None, 1)


def test_stale_writer_cannot_commit(store):
    stale_store = store.at_version(0)
    add_person(store, 2)
    with pytest.raises(FileExistsError):
        add_person(stale_store, 3)
    assert collect_rows(store.at_version(1), PERSONS, "personal_id") == [(1,), (2,)]


def test_insert_uses_null_safe_key_matching(spark, store):
    for _ in range(2):
        with store.transaction() as txn:
            txn.insert(
                schemas.QUARANTINE,
                make_df(spark, schemas.QUARANTINE, [{"feed": "work", "pos": None}]),
            )
    assert store.read(schemas.QUARANTINE).count() == 1


def test_transaction_rejects_second_write_to_same_table(store):
    with pytest.raises(ValueError, match="already changed"), store.transaction() as txn:
        txn.append(PERSONS, store.read(PERSONS))
        txn.append(PERSONS, store.read(PERSONS))


def test_upsert_writes_only_input_rows_without_scanning_table(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.upsert(
            PERSONS,
            make_df(
                spark,
                PERSONS,
                [{"personal_id": personal_id} for personal_id in range(9000)],
            ),
        )
    updates = [
        {"personal_id": personal_id, "sdo_person_id": 70}
        for personal_id in range(0, 9000, 9)
    ]
    with rows_moved(spark, tmp_path) as metrics, store.transaction() as txn:
        txn.upsert(PERSONS, make_df(spark, PERSONS, updates))
    assert (metrics.scanned, metrics.written) == (0, 1000)
    assert store.read(PERSONS).agg(count("*"), F.sum("sdo_person_id")).first() == (
        9000,
        70_000,
    )


def test_writes_and_compactions_match_dict_reference_model(spark, store):
    rng, expected = random.Random(3), dict.fromkeys(range(3))
    for step, operation in enumerate(
        "upsert delete insert upsert pack insert rewrite upsert delete pack".split()
    ):
        batch = dict.fromkeys(rng.sample(range(8), 3), step)
        rows = [
            {
                "jp_instructions_id": n,
                "work_date": TODAY if n % 3 else YESTERDAY,
                "jp_id": step,
            }
            for n in batch
        ]
        with store.transaction() as txn:
            getattr(txn, operation)(
                ASSIGNMENTS,
                0 if operation == "pack" else make_df(spark, ASSIGNMENTS, rows),
            )
        remaining = {key: value for key, value in expected.items() if key not in batch}
        expected = {
            "pack": expected,
            "delete": remaining,
            "insert": batch | expected,
        }.get(operation, expected | batch)
        assert collect_rows(store, ASSIGNMENTS, "jp_instructions_id jp_id") == sorted(
            expected.items()
        ), operation
    assert not any(map(holds_changes, store.parts(ASSIGNMENTS)))


def find_plan_ancestors(plan, predicate):
    """Return the ancestor names, nearest first, of each physical plan node that matches `predicate`."""
    if predicate(plan):
        return [[]]
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return [
        [*path, plan.nodeName()]
        for child in children
        for path in find_plan_ancestors(child, predicate)
    ]


def test_merge_does_not_shuffle_bucketed_staff_with_or_without_deltas(
    spark, store, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    page = {
        "form_id": snapshots.STAFF.form_id,
        "body": page_body(staff_record(1), staff_record(500)),
    }
    snapshot_df = snapshots.read_form(
        make_df(spark, schemas.MASTER_FEED, [page]), snapshots.STAFF
    )
    for operation, staff_ids in (
        ("replace", range(100)),
        ("upsert", [1]),
        ("upsert", [2]),
    ):
        with store.transaction() as txn:
            getattr(txn, operation)(
                STAFF,
                make_df(
                    spark, STAFF, [{"pred_id": 1, "sotr_id": n} for n in staff_ids]
                ),
            )
        changes_df = merge.replay_snapshots(
            store.read_layers(STAFF, store.parts(STAFF)), snapshot_df, snapshots.STAFF
        )
        plan = changes_df._jdf.queryExecution().executedPlan()
        [ancestors] = find_plan_ancestors(
            plan, lambda node: "SelectedBucketsCount" in node.simpleString(100)
        )
        assert "SortMergeJoin" in ancestors and "Exchange" not in ancestors
        assert sorted(row.action for row in changes_df.collect()) == [
            "insert",
            "update",
        ]
    assert not spark.catalog.listTables()


def test_ranges_cover_all_ids_and_exclude_largest_gaps(spark):
    outliers_df = spark.createDataFrame(
        [(-(2**63),), (5,), (7,), (None,), (2**63 - 1,)], "id bigint"
    )
    ids_df = spark.range(10**6, 10**6 + 300_000).union(outliers_df)
    assert compute_covering_ranges(ids_df, "id", 4) == [
        (-(2**63),) * 2,
        (5, 7),
        (10**6, 10**6 + 299_999),
        (2**63 - 1,) * 2,
    ]
    assert compute_covering_ranges(ids_df.limit(0), "id") == []


def test_concurrent_transactions_conflict_only_when_rewriting_same_directory(store):
    with store.transaction() as txn:
        txn.replace(PERSONS, store.read(PERSONS))
        add_person(store, 2)
    assert collect_rows(store, PERSONS, "personal_id") == [(1,), (2,)]
    with pytest.raises(
        RuntimeError, match="meanwhile"
    ), store.transaction() as outer_txn, store.transaction() as inner_txn:
        outer_txn.replace(PERSONS, store.read(PERSONS))
        inner_txn.delete(PERSONS, store.read(PERSONS).where("personal_id = 1"))
    assert collect_rows(store, PERSONS, "personal_id") == [(2,)]


def test_compaction_merges_appended_parts_and_is_idempotent(spark, store):
    for jp_id in (2, 3, 4):
        with store.transaction() as txn:
            txn.append(JOB_TYPES, make_df(spark, JOB_TYPES, [{"jp_id": jp_id}]))
    pack_tables(store, max_loose=2)
    compacted_version = store.version
    pack_tables(store, max_loose=0)
    assert (store.version, len(store.parts(JOB_TYPES))) == (compacted_version, 2)
    assert collect_rows(store, JOB_TYPES, "jp_id") == [(2,), (3,), (4,)]


def test_missing_input_dir_raises(spark, tmp_path, state_dir):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "nowhere", state_dir)


def test_incompatible_state_layout_is_rejected(spark, tmp_path):
    (tmp_path / "versions").mkdir()
    (tmp_path / "versions" / "0000000001.json").write_text(
        '{"tables": {}, "marks": {}}'
    )
    with pytest.raises(ValueError, match="another layout"):
        Store(spark, tmp_path, tmp_path)
