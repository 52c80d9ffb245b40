"""Tests that the models and approximate aggregations stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest

from crewbrief import schemas
from crewbrief.queries import reports
from crewbrief.sources.store import Store
from tests.builders import TODAY, write_input_folder
from tests.odd_tables import EdgeCaseTables
from tests.sequential.feeds import Tables, first_by_key, group_by


def get_closed_assignments(tables):
    return [row for row in tables.assignments if row.sdo_evaluation is not None]


def exact_pass_probabilities(rows):
    """Return the reference pass probability for each job type.

    Minimises the model's objective using Newton's method with the full Hessian.
    """
    person_ids, person_idx = np.unique(
        [row.personal_id for row in rows], return_inverse=True
    )
    job_ids, job_idx = np.unique([row.jp_id for row in rows], return_inverse=True)
    job_idx = job_idx + len(person_ids)
    n_params = len(person_ids) + len(job_ids)
    passed = np.array([row.sdo_status_id == 1 for row in rows])
    params = np.zeros(n_params)
    while True:
        prob = 1 / (1 + np.exp(params[job_idx] - params[person_idx]))
        gradient = (
            params
            + np.bincount(person_idx, prob - passed, n_params)
            - np.bincount(job_idx, prob - passed, n_params)
        )
        if np.abs(gradient).max() < 1e-7:
            return dict(
                zip(
                    job_ids.tolist(),
                    1 / (1 + np.exp(params[len(person_ids) :])),
                    strict=True,
                )
            )
        hessian = np.eye(n_params)
        for i, j, sign in (
            (person_idx, person_idx, 1),
            (job_idx, job_idx, 1),
            (person_idx, job_idx, -1),
            (job_idx, person_idx, -1),
        ):
            np.add.at(hessian, (i, j), sign * prob * (1 - prob))
        params -= np.linalg.solve(hessian, gradient)


def assert_difficulties_are_optimal(spark, input_dir):
    rows = get_closed_assignments(Tables(input_dir))
    fitted = reports.briefing_difficulty_model(spark, input_dir).collect()
    expected_counts = {
        job_id: (len(group), sum(row.sdo_status_id == 1 for row in group))
        for job_id, group in group_by(rows, "jp_id").items()
    }
    assert {
        row.jp_id: (row.n_closed, row.n_passed) for row in fitted
    } == expected_counts
    assert {row.jp_id: row.pass_probability for row in fitted} == pytest.approx(
        exact_pass_probabilities(rows), rel=0.005
    )


def test_difficulty_model_converges(spark, data_dir):
    assert_difficulties_are_optimal(spark, data_dir)


@pytest.mark.parametrize(
    "takings",
    [
        [(1, 1, 1)] * 300
        + [(1, 2, 0)] * 200
        + [(1, 2, 1)] * 50
        + [(2, 3, None)] * 100
        + [(3, 1, 0), (3, 4, 1)],
        [
            (job_id // 2, job_id, int(n < n_passed))
            for job_id, n_passed in enumerate((2700, 2000, 300, 900))
            for n in range(3000)
        ],
    ],
    ids=["one-sided takers", "job types tied in pairs"],
)
def test_difficulty_model_converges_with_few_people_and_many_attempts(
    spark, tmp_path, takings
):
    assignments = [
        {
            "jp_instructions_id": n,
            "personal_id": personal_id,
            "jp_id": job_id,
            "sdo_status_id": status,
            "sdo_evaluation": 0,
        }
        for n, (personal_id, job_id, status) in enumerate(takings)
    ]
    assert_difficulties_are_optimal(
        spark, write_input_folder(tmp_path, assignments=assignments)
    )


def test_risk_model_auc_and_calibration_on_holdout_set(spark, sample_dir, state_dir):
    input_dir = str(sample_dir / "sf0.1")
    risk_by_id = dict(reports.failure_risk_model(spark, input_dir, state_dir).collect())
    scored = [
        row
        for row in Tables(input_dir).assignments
        if row.work_date >= date(2024, 1, 12) and row.sdo_mmember_id
    ]
    assert set(risk_by_id) == {row.jp_instructions_id for row in scored}

    holdout = [row for row in scored if row.sdo_evaluation is not None]
    risk = np.array([risk_by_id[row.jp_instructions_id] for row in holdout])
    failed = np.array([row.sdo_status_id != 1 for row in holdout])
    auc = (np.sign(risk[failed, None] - risk[~failed]).mean() + 1) / 2
    assert auc > 0.7 and abs(risk.mean() - failed.mean()) < 0.03

    metrics = Store(spark, input_dir, state_dir).read(schemas.RISK_QUALITY).first()
    assert metrics[1:] == pytest.approx(
        (len(holdout), auc, risk.mean(), failed.mean()), abs=0.001
    )


def test_risk_model_has_no_label_leakage(spark, tmp_path):
    tables = EdgeCaseTables(1).all()
    rng = random.Random(0)
    before = dict(
        reports.failure_risk_model(
            spark, write_input_folder(tmp_path / "before", **tables)
        ).collect()
    )
    for row in tables["assignments"]:
        if row["work_date"] >= date(2024, 1, 12):
            row.update(
                sdo_status_id=rng.choice([0, 1]), sdo_evaluation=rng.choice([None, 5])
            )
    after = dict(
        reports.failure_risk_model(
            spark, write_input_folder(tmp_path / "after", **tables)
        ).collect()
    )
    assert after == pytest.approx(before) and all(
        0 < risk < 1 for risk in before.values()
    )


def test_models_handle_no_closed_assignments(spark, tmp_path):
    assignment = {
        "jp_instructions_id": 1,
        "jp_id": 1,
        "personal_id": 1,
        "sdo_mmember_id": 1,
        "work_date": TODAY,
    }
    input_dir = write_input_folder(tmp_path, assignments=[assignment])
    assert reports.failure_risk_model(spark, input_dir).collect() == [(1, 0.5)]
    assert reports.briefing_difficulty_model(spark, input_dir).isEmpty()


def test_approx_people_briefed_is_within_tolerance(spark, data_dir):
    tables = Tables(data_dir)
    road_by_person = {
        key: tables.road_of.get(row.pred_id)
        for key, row in first_by_key(tables.persons, "personal_id").items()
    }
    passed_rows = [
        row
        for row in get_closed_assignments(tables)
        if row.sdo_status_id == 1 and road_by_person.get(row.personal_id) is not None
    ]
    rows_by_road_day = dict(
        group_by(
            passed_rows, lambda row: (road_by_person[row.personal_id], row.work_date)
        )
    )
    estimates = reports.approx_people_briefed(spark, data_dir).collect()
    assert {row[:2]: row.n_passed for row in estimates} == {
        key: len(rows) for key, rows in rows_by_road_day.items()
    }
    for road, day, _, *approx_counts in estimates:
        for estimate, window_days in zip(approx_counts, (1, 7), strict=True):
            exact = len(
                {
                    row.personal_id
                    for lag in range(window_days)
                    for row in rows_by_road_day.get((road, day - timedelta(lag)), [])
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_duration_quantiles_are_observed_values_within_rank_error(
    spark, data_dir
):
    rows_by_job = group_by(
        (
            row
            for row in get_closed_assignments(Tables(data_dir))
            if (row.sdo_duration or 0) > 0
        ),
        "jp_id",
    )
    estimates = reports.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.jp_id: row.n_rows for row in estimates} == {
        job_id: len(rows) for job_id, rows in rows_by_job.items()
    }
    for job_id, n_rows, *quantiles in estimates:
        durations = sorted(row.sdo_duration for row in rows_by_job[job_id])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations
            assert bisect_left(durations, value) / n_rows <= probability + 0.005
            assert bisect_right(durations, value) / n_rows >= probability - 0.005
