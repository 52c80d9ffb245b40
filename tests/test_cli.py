"""Tests for running jobs, streams and queries from the CLI."""

import pytest

from crewbrief import cli, schemas
from crewbrief.sources.store import Store
from tests import scenario
from tests.builders import NOW, add_file, write_input_folder
from tests.scenario import collect_rows


@pytest.fixture
def folders(spark, tmp_path, state_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = write_input_folder(
        tmp_path, **scenario.make_initial_tables(), **scenario.make_recorded_replies()
    )
    return ["--input", input_dir, "--state", state_dir, "--as-of", NOW.isoformat()]


def test_stream_and_batch_job_share_state_dir(spark, folders, tmp_path, state_dir):
    cli.main(["stream", "intake", "feed-health", *folders])
    cli.main(["reconcile", *folders])
    store = Store(spark, tmp_path, state_dir)
    assert collect_rows(
        store, schemas.ASSIGNMENTS, "jp_instructions_id sdo_evaluation"
    ) == [(101, 95), (102, None)]
    assert collect_rows(
        store, schemas.FEED_HEALTH, "dor_kod n_replies n_unusable n_items"
    ) == [(1, 3, 1, 4)]


def test_lists_shows_and_writes_queries(spark, folders, tmp_path, capsys):
    cli.main(["list"])
    cli.main(["query", "request_keys", *folders[:4]])
    stdout = capsys.readouterr().out
    assert "merge_staff" in stdout and "PODR_1_1" in stdout
    cli.main(["query", "crew_days", *folders, "--output", str(tmp_path / "days")])
    assert spark.read.parquet(str(tmp_path / "days")).count() == 1


def test_live_job_uses_server_url_from_settings(folders, tmp_path, monkeypatch):
    settings = b"<settings><work><enabled>true</enabled><server>http://depot.example</server></work></settings>"
    add_file(
        tmp_path,
        schemas.SETTINGS_DOCS,
        [{"seq": 9, "docform_id": 10001, "shablon": settings}],
    )
    unsent_status = {
        "jp_instructions_id": 1,
        "status": 2,
        "status_index": 0,
        "date_set": NOW,
    }
    add_file(tmp_path, schemas.STATUS_JOURNAL, [unsent_status])
    # These are dummy credentials for the test.
    secret_file = tmp_path / "secret.txt"
    call_log = str(tmp_path / "calls.txt")
    secret_file.write_text("made-up")
    monkeypatch.setattr(
        cli, "HttpTransport", lambda: scenario.make_fake_transport(call_log)
    )
    cli.main(
        [
            "deliver",
            "--live",
            "--app-id",
            "app",
            "--secret-file",
            str(secret_file),
            *folders,
        ]
    )
    assert len(scenario.calls(call_log, "POST http://depot.example/setjpi")) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["cycle", "--live"],
        ["sync"],
        ["query", "request_keys"],
        ["query", "expiry", "--app-id", "app"],
        ["stream", "outcomes", "--interval", "1 minute"],
        ["stream", "merge", "--complete-after", "5"],
    ],
    ids=" ".join,
)
def test_rejects_invalid_option_combinations(folders, arguments):
    with pytest.raises(SystemExit):
        cli.main([*arguments, *folders])
