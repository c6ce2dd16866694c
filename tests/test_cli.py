import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table, timestamp_at, sent_event, collect_column
from typetrail.cli import main
from typetrail.plans.index import named_queries
from typetrail.schemas import EVENT_TYPES, TYPED_INCORRECT, UPLOADS_SCHEMA
from typetrail.streaming.monitors import live_leaderboard_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args], spark) == exit_code
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_uploads_to_dashboard(run, lake, tmp_path):
    # The last event's type is deliberately misspelled, so it is loaded only after being reprocessed from quarantine.
    events = [
        *map(sent_event, EVENT_TYPES),
        sent_event(TYPED_INCORRECT, event_type="WORD_TYPED_INCORRECT"),
    ]
    pq.write_table(
        make_arrow_table(
            UPLOADS_SCHEMA, [(1, timestamp_at(), "KR", "11", json.dumps(events))]
        ),
        tmp_path / "uploads.parquet",
    )
    (tmp_path / "words.js").write_text("['blue', 'bolt']")

    assert (
        run("seed-catalog", lake.root, "--pack", "en", tmp_path / "words.js")
        == "2 words added\n"
    )
    run("ingest", lake.root, tmp_path / "uploads.parquet")
    assert (
        json.loads(run("load", lake.root, "--until", datetime.now(UTC)))[
            "invalid_count"
        ]
        == 1
    )
    run("reprocess", lake.root)
    assert (
        json.loads(run("load", lake.root, "--until", datetime.now(UTC)))[
            "attempts_written"
        ]
        == 1
    )
    run("compact-tables", lake.root, "--more-than", 1)
    assert "tables/attempts/write=" in run("unused-folders", lake.root)
    run("dashboard", lake.root, tmp_path / "dashboard")

    dashboard = json.loads(next((tmp_path / "dashboard").glob("*.json")).read_text())
    assert [entry["final_score"] for entry in dashboard["top_rankings"]] == [4]
    assert dashboard["word_stats"] == [
        {"lang": "en", "intended_word": "blue", "cnt": 2, "avg_match_ratio": 0.5}
    ]
    assert "|3 " in run(
        "sql",
        lake.root,
        "SELECT count(*) FROM attempts JOIN sessions USING (session_id)",
    )


def test_failed_load_returns_exit_code_one(run, lake):
    state_dir = Path(lake.state_folder("scheduled_load"))
    state_dir.mkdir(parents=True)
    # Simulate a truncated watermark file.
    (state_dir / "000000000001.json").write_text("")
    assert json.loads(run("load", lake.root, exit_code=1))["succeeded"] is False


def test_load_rejects_future_cutoff(run, lake):
    with pytest.raises(SystemExit):
        run("load", lake.root, "--until", "2999-01-01")
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    "command",
    ["load", "rebuild-attempts", "reprocess", "repair-sessions", "compact-tables"],
)
def test_jobs_handle_empty_lake(run, lake, command):
    run(command, lake.root)


@pytest.mark.parametrize(
    "command", ["migrate", "upsert-attempts", "upsert-sessions", "dedup-events"]
)
def test_event_log_jobs_write_output_table(run, lake, awkward_dir, command):
    run(command, lake.root, f"{awkward_dir}/game_events.parquet")
    assert list(Path(lake.root, "tables").rglob("*.parquet"))


def test_stream_processes_available_input_and_terminates(
    spark, run, lake, awkward_dir, tmp_path
):
    spark.read.parquet(f"{awkward_dir}/game_events.parquet").repartition(
        2
    ).write.parquet(str(tmp_path / "inbox"))
    run(
        "stream",
        lake.root,
        "leaderboard",
        "--input",
        tmp_path / "inbox",
        "--max-files",
        1,
    )
    assert collect_column(live_leaderboard_table(lake).read(), "rank") == list(
        range(1, 11)
    )


def test_queries_can_be_listed_and_run(run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        named_queries()
    )
    run("query", "leaderboard", awkward_dir, "--output", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").num_rows == 10


def test_query_accepts_date_options_only_when_supported(run, awkward_dir, tmp_path):
    date_options = "--first-day", "2026-02-09", "--last-day", "2026-02-09"
    run(
        "query",
        "attempts_day_range_scan",
        awkward_dir,
        *date_options,
        "--output",
        tmp_path / "result",
    )
    assert {str(day) for day in pq.read_table(tmp_path / "result")["day"]} == {
        "2026-02-09"
    }
    with pytest.raises(SystemExit, match="takes no first_day or last_day"):
        run("query", "leaderboard", awkward_dir, *date_options)


def test_repeated_migration_is_reported_as_skipped(run, lake, awkward_dir):
    run("migrate", lake.root, f"{awkward_dir}/game_events.parquet")
    report = run(
        "migrate", lake.root, f"{awkward_dir}/game_events.parquet", exit_code=1
    )
    assert json.loads(report) == {"sessions": "skipped", "attempts": "skipped"}
