"""Tests that incremental jobs read only open or new records instead of scanning the full history."""

from datetime import timedelta
from crewbrief.operators import registries
from crewbrief.operators.ranges import compute_covering_ranges
from crewbrief.plans.maintenance import pack_tables
from crewbrief.schemas import ASSIGNMENTS, PERSONS, STATUS_JOURNAL
from crewbrief.session import stage
from crewbrief.sources import views
from tests import scenario
from tests.builders import (
    NOW,
    RECEIPT_BODY,
    TODAY,
    add_file,
    ago,
    make_df,
    result_body,
    write_input_folder,
)
from tests.comparing import assert_same_rows
from tests.metrics import rows_moved
from tests.scenario import calls, make_fake_transport, open_run

LAST_YEAR = TODAY - timedelta(days=365)
RECENT = 10**7


def make_assignment(assignment_id, work_date, **fields):
    return dict(
        jp_instructions_id=assignment_id,
        jp_id=5,
        personal_id=1,
        sdo_mmember_id=assignment_id,
        work_date=work_date,
        **fields,
    )


def status(assignment_id, index=0, **overrides):
    return {
        "jp_instructions_id": assignment_id,
        "status_index": index,
        "status": 3,
        "date_set": ago(hours=1),
    } | overrides


def write_input_with_history(input_dir, n_closed):
    """Write 30 days of closed, reported assignments, plus two open assignments whose last poll failed.

    Also writes one person and one past briefing session per closed assignment.
    """
    closed_ids = range(1000, 1000 + n_closed)
    receipt = {
        "kind": "status",
        "sent_status": 3,
        "sent_result": "",
        "body": RECEIPT_BODY,
    }
    replies = [
        *(
            {"kind": "result", "sdo_mmember_id": n, "body": result_body(1)}
            for n in closed_ids
        ),
        *(
            {"kind": "enrol", "sdo_measure_id": n, "sdo_person_id": n, "body": str(n)}
            for n in closed_ids
        ),
        *(receipt | {"jp_instructions_id": n} for n in closed_ids),
        *(
            {"kind": "result", "sdo_mmember_id": n, "error": "timeout"}
            for n in (1, RECENT)
        ),
    ]
    history = [
        make_assignment(
            n, TODAY - timedelta(days=n % 30), sdo_evaluation=100, sdo_status_id=1
        )
        for n in closed_ids
    ]
    tables = {
        "assignments": [
            make_assignment(1, LAST_YEAR),
            *history,
            make_assignment(RECENT, TODAY),
        ],
        "status_journal": [status(n, date_sent=NOW) for n in (1, *closed_ids, RECENT)],
        "persons": [{"personal_id": n, "person_id": f"former{n}"} for n in closed_ids],
        "briefing_sessions": [
            {"jp_id": n, "sdo_measure_id": n, "work_date": LAST_YEAR}
            for n in closed_ids
        ],
    }
    return write_input_folder(
        input_dir, **scenario.make_initial_tables(), **tables, service_replies=replies
    )


def write_input_with_staff(input_dir, n_members):
    """Write the scenario tables plus `n_members` staff rows with unique IDs and logins. The first row is Ivanov."""
    members = [
        {
            "pred_id": 2,
            "sotr_id": n,
            "podr_id": 1,
            "personid": f"P{n * 10 + 1}",
            "login": f"Member_{n}",
            "added": NOW,
        }
        for n in range(n_members)
    ]
    return write_input_folder(
        input_dir,
        **scenario.make_initial_tables(),
        **scenario.make_recorded_replies(),
        staff=members,
    )


def test_covering_ranges_for_sparse_ids_need_at_most_three_scans(spark, tmp_path):
    ids_df = stage(spark.range(20_000).selectExpr("xxhash64(id) AS id"))
    with rows_moved(spark, tmp_path) as metrics:
        ranges = compute_covering_ranges(ids_df, "id")
    assert metrics.scanned <= 3 * 20_000 and len(ranges) == 128
    assert all(
        any(low <= value <= high for low, high in ranges)
        for (value,) in ids_df.collect()
    )


def test_views_reflect_writes_that_skip_view_refresh(spark, tmp_path, state_dir):
    store = open_run(
        spark,
        write_input_folder(tmp_path, assignments=[make_assignment(1, TODAY)]),
        state_dir,
    ).store
    candidate_ids_df = spark.range(9).toDF("jp_instructions_id")

    def commit_change(operation, *rows, refresh_views=False):
        with store.transaction() as txn:
            getattr(txn, operation)(ASSIGNMENTS, make_df(spark, ASSIGNMENTS, rows))
            for view in (views.OPEN_ASSIGNMENTS, views.ASSIGNMENT_IDS) * refresh_views:
                view.save(txn)

    def get_open_and_known_ids():
        view_dfs = (
            views.OPEN_ASSIGNMENTS.read(store),
            views.ASSIGNMENT_IDS.find(store, candidate_ids_df).distinct(),
        )
        return [
            sorted(row.jp_instructions_id for row in df.collect()) for df in view_dfs
        ]

    commit_change("append", make_assignment(2, TODAY), refresh_views=True)
    add_file(tmp_path, ASSIGNMENTS, [make_assignment(3, LAST_YEAR)])
    assert get_open_and_known_ids() == [[1, 2, 3], [1, 2, 3]]
    commit_change(
        "upsert", make_assignment(2, TODAY, sdo_evaluation=0), refresh_views=True
    )
    commit_change("append", make_assignment(4, TODAY))
    commit_change("upsert", make_assignment(1, TODAY, sdo_evaluation=0))
    assert get_open_and_known_ids() == [[3, 4], [1, 2, 3, 4]]
    pack_tables(store, max_loose=0)
    assert get_open_and_known_ids() == [[3, 4], [1, 2, 3, 4]]
    commit_change("replace", make_assignment(5, TODAY))
    assert get_open_and_known_ids() == [[5], [5]]


def test_person_views_match_base_table_with_or_without_refresh(
    spark, tmp_path, state_dir
):
    def make_person(personal_id, person_id, sdo_person_id=None):
        return {
            "personal_id": personal_id,
            "person_id": person_id,
            "sdo_person_id": sdo_person_id,
        }

    store = open_run(
        spark,
        write_input_folder(
            tmp_path, persons=[make_person(1, "a"), make_person(5, "a")]
        ),
        state_dir,
    ).store
    lookup_keys_df = registries.with_id_hash(
        spark.sql("SELECT explode(array('a', 'a', '', 'unknown')) AS person_id")
    )

    def commit_and_verify(operation, *rows, refresh_views=False):
        with store.transaction() as txn:
            getattr(txn, operation)(PERSONS, make_df(spark, PERSONS, rows))
            for view in (views.PERSONS_BY_ID, views.HIGHEST_PERSON) * refresh_views:
                view.save(txn)
        matched_df = PERSONS.conform(views.PERSONS_BY_ID.find(store, lookup_keys_df))
        assert_same_rows(
            matched_df, store.read(PERSONS).where("person_id IN ('a', '')")
        )
        return views.HIGHEST_PERSON.read(store).first().personal_id

    assert (
        commit_and_verify(
            "append", make_person(6, ""), make_person(7, "b"), refresh_views=True
        )
        == 7
    )
    assert commit_and_verify("upsert", make_person(1, "a", sdo_person_id=-3)) == 7
    assert (
        commit_and_verify(
            "upsert",
            make_person(6, "", sdo_person_id=4),
            make_person(8, "c"),
            refresh_views=True,
        )
        == 8
    )
    pack_tables(store, max_loose=0)
    assert commit_and_verify("append", make_person(9, "d")) == 9
    assert commit_and_verify("replace", make_person(2, "a")) == 2
