"""Tests for the ingest and load jobs. The malformed bodies, lines and watermarks are synthetic."""

import json
import logging
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.building import (
    timestamp_at,
    get_file_mtimes,
    make_df,
    write_raw_file,
    collect_rows,
    sent_event,
    collect_column,
)
from tests.measuring import measure_action
from typetrail.functions.times import EPOCH
from typetrail.jobs.ingest import IngestCounts, audit_ingest, ingest, land_uploads
from typetrail.jobs.load import (
    LoadContext,
    LoadCounts,
    load_attempts,
    load_flat_events,
    load_tables,
)
from typetrail.jobs.scheduled import ScheduledLoad
from typetrail.operators.uploads import (
    compare_claimed_countries,
    validate_uploads,
    parse_landed_envelopes,
)
from typetrail.schemas import (
    GAME_OVER,
    GAME_START,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    UPLOADS_SCHEMA,
    WORD_SPAWN,
)
from typetrail.sources.journal import Journal, UnreadableStateError
from typetrail.sources.lake import Lake
from typetrail.sources.quarantine_zone import QuarantineZone


def make_game_events(session_id):
    event_types = (GAME_START, WORD_SPAWN, TYPED_INCORRECT, TYPED_CORRECT, GAME_OVER)
    return [sent_event(event_type, session_id=session_id) for event_type in event_types]


def read_lake_contents(lake):
    """Return sorted session IDs from the sessions and attempts tables, then sorted quarantined lines."""
    session_ids = [
        sorted(collect_column(table.read(), "session_id"))
        for table in (lake.sessions, lake.attempts)
    ]
    return *session_ids, sorted(collect_column(lake.quarantine.records(), "line"))


def test_land_uploads_modifies_only_geo_fields(spark, lake):
    edge_case_event = {
        "event_id": 7,
        "x": [None, {"y": 1e-7}],
        "big": 10**30,
        "text": "줄\n바꿈",
        "": 0.1,
        "Web_Context": 1,
    }
    events = [
        edge_case_event | {"web_context": {"country": "forged", "screen": None}},
        {"web_context": "text"},
        {},
    ]
    uploads = [
        (1, timestamp_at(), None, "", json.dumps(events, indent=2)),
        (2, timestamp_at(), "KR", "11", "[{}, 5]"),
    ]
    land_uploads(lake, make_df(spark, UPLOADS_SCHEMA, uploads))
    geo_fields = {"country": "UNKNOWN", "region": ""}
    assert [json.loads(line) for line in collect_column(lake.raw.read(), "line")] == [
        edge_case_event | {"web_context": geo_fields | {"screen": None}},
        {"web_context": geo_fields},
        {"web_context": geo_fields},
    ]


def test_land_uploads_preserves_values_a_parser_would_alter_or_reject(spark, lake):
    numbers = [
        "1e400",
        "-1E-400",
        "-0.0",
        "1234567890" * 5,
        "7" * 1100,
        "0." + "1" * 60,
    ]
    values = [
        *numbers,
        r'"\ud83d"',
        r'"\udc00\ud83d"',
        r'"\\ud83d\udc00"',
        "[" * 50_000 + "]" * 50_000,
    ]
    bodies = [
        f'[ {{"event_id": "e",\n"x": {value}, "web_context": {{"country": "US"}}}} ]'
        for value in values
    ]
    uploads = make_df(
        spark,
        UPLOADS_SCHEMA,
        [
            (upload_id, timestamp_at(), "KR", None, body)
            for upload_id, body in enumerate(bodies)
        ],
    )
    land_uploads(lake, uploads)
    geo_json = '"web_context":{"country":"KR","region":"UNKNOWN"}'
    assert set(collect_column(lake.raw.read(), "line")) == {
        f'{{"event_id":"e","x":{value},{geo_json}}}' for value in values
    }
    assert collect_rows(
        parse_landed_envelopes(lake.raw.read()), "event_id", "web_context.country"
    ) == [("e", "KR")] * len(values)
    assert collect_rows(compare_claimed_countries(uploads)) == [
        (n, 1, "e", "KR", "US", True) for n in range(len(values))
    ]


def test_typical_upload_bodies_are_split_in_jvm(spark):
    events = [
        *make_game_events("3e45-1e9"),
        sent_event(
            TYPED_CORRECT, {"word": "🌧 사과 한", "current_speed": 1.2000000000000002}
        ),
    ]
    validated_df = validate_uploads(
        make_df(
            spark, UPLOADS_SCHEMA, [(1, timestamp_at(), "KR", "11", json.dumps(events))]
        )
    )
    assert collect_rows(validated_df, "events_received", "texts") == [(6, None)]


def test_ingest_writes_receipt_per_upload_and_stores_rejected_bodies(spark, lake):
    bodies = ["[{}, {}]", " [ ] ", None, "[{}, 1e3]", '[{"사과": 1e3}', '[{"a": 1e3}]']
    uploads = make_df(
        spark,
        UPLOADS_SCHEMA,
        [
            (n, timestamp_at(days=n // 5), None, None, body)
            for n, body in enumerate(bodies)
        ],
    )
    assert ingest(lake, uploads) == IngestCounts(2, 1, 3, 3)
    assert sorted(collect_rows(lake.receipts.read().drop("arrival_ts"))) == [
        (0, "success", 2, "raw/2026/02/01"),
        (1, "empty", 0, None),
        *((n, "malformed", 0, None) for n in (2, 3, 4)),
        (5, "success", 1, "raw/2026/02/02"),
    ]
    assert (
        sorted(collect_rows(lake.refused_uploads.read(), "upload_id", "body"))
        == list(enumerate(bodies))[1:5]
    )
    assert sorted(collect_rows(audit_ingest(lake))) == [
        (date(2026, 2, 1), 1, 1, 3, 2, 2, 4, 26),
        (date(2026, 2, 2), 1, 0, 0, 1, 1, 0, 0),
    ]


def test_load_writes_sessions_attempts_and_quarantine(lake, caplog):
    write_raw_file(
        lake,
        "a.json.gz",
        timestamp_at(),
        [
            *make_game_events("a"),
            sent_event(GAME_OVER, {"final_score": -1}, session_id="a"),
            "oops",
        ],
    )
    with caplog.at_level(logging.INFO, "typetrail"):
        assert load_tables(
            lake, lake.raw.read(), LoadContext(timestamp_at(60))
        ) == LoadCounts(1, 6, 1, 2, 2)
    assert [record.levelname for record in caplog.records] == ["WARNING"]
    sessions = collect_rows(
        lake.sessions.read(), "final_score", "region", "processing_timestamp"
    )
    assert sorted(sessions) == [
        (-1, "11", timestamp_at(60)),
        (4, "11", timestamp_at(60)),
    ]
    assert set(collect_column(lake.attempts.read(), "current_speed")) == {None, 1.3}
    assert read_lake_contents(lake)[2] == ["oops"]


def test_load_handles_calendar_boundary_timestamps(lake):
    timestamps = ["0001-01-01T00:00+01:00", "1582-10-10", "9999-12-31T23:59-01:00"]
    write_raw_file(
        lake,
        "a.json.gz",
        timestamp_at(),
        [sent_event(TYPED_CORRECT, timestamp=ts) for ts in timestamps],
    )
    load_tables(lake, lake.raw.read(), LoadContext(timestamp_at()))
    epoch_seconds = collect_column(
        lake.attempts.read().selectExpr("unix_seconds(timestamp) AS seconds"), "seconds"
    )
    assert sorted(epoch_seconds) == [-62_135_600_400, -12_219_724_800, 253_402_304_340]


def test_load_without_games_or_attempts_writes_no_tables(lake):
    write_raw_file(lake, "a.json.gz", timestamp_at(), [sent_event(WORD_SPAWN)])
    assert load_tables(
        lake, lake.raw.read(), LoadContext(timestamp_at())
    ) == LoadCounts(files=1, valid_count=1)
    assert not list(Path(lake.root).rglob("*.parquet"))


def test_flat_load_routes_each_line_to_table_or_quarantine(lake):
    write_raw_file(
        lake,
        "a.json.gz",
        timestamp_at(),
        [
            *make_game_events("a"),
            sent_event(TYPED_CORRECT, {"time_to_type_ms": None}),
            "oops",
        ],
    )
    assert load_flat_events(
        lake, lake.raw.read(), LoadContext(timestamp_at())
    ) == LoadCounts(1, 5, 2, events_written=5)
    assert sorted(collect_column(lake.quarantine.records(), "error_type")) == [
        "ValidationError",
        "ValueError",
    ]
    assert ["bolt", "사과"] in collect_column(lake.flat_events.read(), "visible_words")


def test_each_file_is_loaded_once_regardless_of_event_time(lake):
    write_raw_file(lake, "a.json.gz", timestamp_at(days=10), make_game_events("a"))
    write_raw_file(lake, "b.json.gz", timestamp_at(1, days=10), make_game_events("b"))
    reports = [
        ScheduledLoad(lake).run(start)
        for start in (
            timestamp_at(days=10),
            timestamp_at(days=10),
            timestamp_at(days=11),
            timestamp_at(days=12),
        )
    ]
    assert [report.counts.files for report in reports] == [1, 0, 1, 0]
    assert [report.watermark for report in reports] == [
        timestamp_at(days=10),
        timestamp_at(days=10),
        timestamp_at(days=11),
        timestamp_at(days=11),
    ]
    assert read_lake_contents(lake) == (["a", "b"], ["a", "a", "b", "b"], [])


def test_batch_without_valid_lines_is_retried_but_quarantined_once(lake, caplog):
    write_raw_file(lake, "a.json.gz", timestamp_at(), ["oops"])
    assert ScheduledLoad(lake).run(timestamp_at()).watermark == EPOCH
    assert [record.levelname for record in caplog.records] == ["CRITICAL"]
    write_raw_file(lake, "b.json.gz", timestamp_at(1), make_game_events("b"))
    assert ScheduledLoad(lake).run(timestamp_at(1)).counts == LoadCounts(2, 5, 1, 1, 2)
    assert read_lake_contents(lake) == (["b"], ["b", "b"], ["oops"])


def test_late_file_in_old_partition_loads_once_without_rereading_other_files(lake):
    loaded_file = write_raw_file(
        lake, "a.json.gz", timestamp_at(), make_game_events("a")
    )
    ScheduledLoad(lake).run(timestamp_at())
    # Deliberately corrupt the file so that reading it again would fail.
    loaded_file.write_text("not gzip")
    os.utime(loaded_file, (timestamp_at().timestamp(), timestamp_at().timestamp()))
    write_raw_file(
        lake,
        "late.json.gz",
        timestamp_at(hours=1),
        make_game_events("late"),
        arrived=timestamp_at(days=-365),
    )
    assert [
        ScheduledLoad(lake).run(timestamp_at(hours=hours)).counts.files
        for hours in (6, 12)
    ] == [1, 0]
    assert read_lake_contents(lake)[0] == ["a", "late"]


def test_task_count_does_not_scale_with_small_file_count(spark, tmp_path):
    def count_load_tasks(num_files):
        lake = Lake(spark, str(tmp_path / str(num_files)))
        for i in range(num_files):
            write_raw_file(
                lake, f"{i}.json.gz", timestamp_at(), make_game_events(str(i))
            )
        metrics = measure_action(spark, lambda: ScheduledLoad(lake).run(timestamp_at()))
        assert read_lake_contents(lake)[0] == sorted(map(str, range(num_files)))
        return metrics.tasks

    parallelism = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    assert count_load_tasks(160 * parallelism) < 1.5 * count_load_tasks(
        16 * parallelism
    )
    assert spark.conf.getAll == original_conf


def test_load_attempts_writes_no_sessions(lake):
    write_raw_file(lake, "a.json.gz", timestamp_at(), [*make_game_events("a"), "oops"])
    assert load_attempts(
        lake, lake.raw.read(), LoadContext(timestamp_at())
    ) == LoadCounts(1, 5, 1, attempts_written=2)
    assert read_lake_contents(lake) == ([], ["a", "a"], ["oops"])


def test_scheduled_load_discovers_uploads_in_old_partitions(spark, lake):
    for session_id in ("a", "b"):
        land_uploads(
            lake,
            make_df(
                spark,
                UPLOADS_SCHEMA,
                [
                    (
                        1,
                        timestamp_at(days=-900),
                        "KR",
                        "11",
                        json.dumps(make_game_events(session_id)),
                    )
                ],
            ),
        )
        ScheduledLoad(lake).run(datetime.now(UTC))
    assert read_lake_contents(lake)[0] == ["a", "b"]


@pytest.mark.parametrize("failing", ["sessions", "attempts", "quarantine", "watermark"])
def test_next_run_recovers_from_failure_at_any_step(lake, monkeypatch, failing):
    write_raw_file(lake, "a.json.gz", timestamp_at(), [*make_game_events("a"), "oops"])
    original_write = Journal.write

    def raise_storage_error(*_):
        raise OSError("storage is down")

    def write_or_fail(journal, version, state):
        should_fail_watermark = (
            failing == "watermark"
            and state.get("watermark") == timestamp_at().isoformat()
        )
        (
            raise_storage_error
            if should_fail_watermark or f"tables/{failing}/" in journal._folder.path
            else original_write
        )(journal, version, state)

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "write", write_or_fail)
        if failing == "quarantine":
            patch.setattr(QuarantineZone, "append", raise_storage_error)
        report = ScheduledLoad(lake).run(timestamp_at())
    assert (
        report.succeeded,
        report.watermark,
        ScheduledLoad(lake).progress().watermark,
    ) == (False, EPOCH, EPOCH)

    write_raw_file(lake, "b.json.gz", timestamp_at(1), make_game_events("b"))
    report = ScheduledLoad(lake).run(timestamp_at(2))
    assert (report.counts, report.watermark) == (
        LoadCounts(2, 10, 1, 2, 4),
        timestamp_at(2),
    )
    assert read_lake_contents(lake) == (["a", "b"], ["a", "a", "b", "b"], ["oops"])


@pytest.mark.parametrize("state", ["", "[]", '{"watermark": "soon"}'])
def test_unreadable_watermark_aborts_load_without_writing(lake, state):
    write_raw_file(lake, "a.json.gz", timestamp_at(), make_game_events("a"))
    state_dir = Path(lake.state_folder("scheduled_load"))
    state_dir.mkdir(parents=True)
    (state_dir / "000000000002.json").write_text(state)
    mtimes_before = get_file_mtimes(lake.root)
    assert isinstance(
        ScheduledLoad(lake).run(timestamp_at()).error, UnreadableStateError
    )
    assert get_file_mtimes(lake.root) == mtimes_before
