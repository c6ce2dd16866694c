"""Tests for the backfill, maintenance and publishing jobs."""

import json
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest

from tests.awkward import BOUNDARY_TIMESTAMPS
from tests.building import (
    timestamp_at,
    make_event_log_df,
    get_file_mtimes,
    make_df,
    write_raw_file,
    make_log_row,
    collect_rows,
    sent_event,
    collect_column,
)
from typetrail.jobs import backfill, maintenance
from typetrail.jobs.load import LoadContext, load_tables
from typetrail.jobs.publish import publish_dashboard, seed_catalog
from typetrail.jobs.reprocess import reprocess_quarantine
from typetrail.operators.merging import with_merge_outcome
from typetrail.schemas import (
    ATTEMPTS_SCHEMA,
    GAME_OVER,
    GAME_START,
    SESSIONS_SCHEMA,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WORD_SPAWN,
)
from typetrail.sources.exports import (
    EXPORTED_TABLES,
    read_table,
    read_tables,
    read_word_packs,
)
from typetrail.sources.raw_zone import RawZone


def test_migration_runs_once_and_logs_skipped_rerun(spark, lake, caplog):
    events = make_event_log_df(
        spark, make_log_row(GAME_START, 0), make_log_row(TYPED_CORRECT, 1)
    )
    for migrate in (backfill.migrate_sessions, backfill.migrate_attempts):
        assert [migrate(lake, events, timestamp_at()) for _ in range(2)] == [
            True,
            False,
        ]
    assert caplog.text.count("migrated before") == 2
    assert collect_rows(
        lake.sessions.read(), "game_start_timestamp", "game_over_timestamp"
    ) == [(timestamp_at(), None)]
    assert lake.attempts.read().count() == 1


def test_upsert_attempts_deduplicates_ids_by_first_arrival(spark, lake):
    original = make_df(
        spark,
        ATTEMPTS_SCHEMA,
        [
            {"attempt_id": attempt_id, "timestamp": timestamp_at(days=-3)}
            for attempt_id in ("a", "a", "c", "c")
        ],
    )
    lake.attempts.append(original)
    events = make_event_log_df(
        spark,
        make_log_row(TYPED_CORRECT, 0, event_id="a"),
        make_log_row(TYPED_INCORRECT, 1, event_id="a"),
        make_log_row(TYPED_INCORRECT, 2, event_id="b"),
        make_log_row(WORD_SPAWN, 3, event_id="c"),
        make_log_row(TYPED_CORRECT, 4, event_id="c"),
    )
    source_df = backfill.upsert_attempts(lake, events, timestamp_at())
    merged_df = with_merge_outcome(
        lake.attempts.read(), original, source_df, backfill.ATTEMPT_KEY
    )
    assert sorted(collect_rows(merged_df, "attempt_id", "was_correct", "outcome")) == [
        ("a", True, "updated"),
        ("b", False, "inserted"),
        *[("c", None, "kept")] * 2,
    ]
    mtimes_before = get_file_mtimes(lake.root)
    backfill.upsert_attempts(lake, events, timestamp_at(days=1))
    assert get_file_mtimes(lake.root) == mtimes_before


def test_upsert_sessions_applies_late_arriving_game_start(spark, lake):
    late_start = make_log_row(GAME_START, 110, arrival_ts=timestamp_at(days=2))
    events = make_event_log_df(
        spark, make_log_row(GAME_START, 0), make_log_row(GAME_OVER, 200), late_start
    )
    backfill.upsert_sessions(
        lake, events.filter(events.arrival_ts < timestamp_at(days=1)), timestamp_at()
    )
    assert collect_column(lake.sessions.read(), "game_start_timestamp") == [
        timestamp_at(0)
    ]
    backfill.upsert_sessions(lake, events, timestamp_at(), since=timestamp_at(days=1))
    assert collect_column(lake.sessions.read(), "game_start_timestamp") == [
        timestamp_at(110)
    ]
    mtimes_before = get_file_mtimes(f"{lake.root}/tables")
    backfill.upsert_sessions(lake, events, timestamp_at(1), since=timestamp_at(days=1))
    backfill.upsert_sessions(lake, events, timestamp_at(2))
    assert get_file_mtimes(f"{lake.root}/tables") == mtimes_before


def test_incremental_session_upserts_match_brute_force(
    spark, lake, awkward_dir, small_tasks
):
    events = read_table(spark, awkward_dir, "game_events")
    for since, until in pairwise(
        [
            timestamp_at(days=-99),
            BOUNDARY_TIMESTAMPS[1],
            BOUNDARY_TIMESTAMPS[4],
            timestamp_at(days=99),
        ]
    ):
        backfill.upsert_sessions(
            lake, events.filter(events.arrival_ts < until), timestamp_at(), since
        )

    first_arrivals = {}
    for row in sorted(
        collect_rows(
            events,
            "arrival_ts",
            "line_id",
            "event_id",
            "session_id",
            "event_type",
            "timestamp",
        )
    ):
        first_arrivals.setdefault(row[2], row[3:])
    game_starts = {
        (session_id, ts)
        for session_id, event_type, ts in first_arrivals.values()
        if event_type == GAME_START
    }
    game_ends = {
        (session_id, ts)
        for session_id, event_type, ts in first_arrivals.values()
        if event_type == GAME_OVER
    }
    expected = [
        (
            session_id,
            max(
                (
                    start
                    for other_id, start in game_starts
                    if other_id == session_id and start <= end
                ),
                default=None,
            ),
            end,
        )
        for session_id, end in game_ends
    ]
    assert Counter(
        collect_rows(lake.sessions.read(), *list(SESSIONS_SCHEMA)[:3])
    ) == Counter(expected)


def test_rebuild_reads_and_overwrites_only_recent_partitions(lake):
    def make_attempt(event_id, day):
        return sent_event(
            TYPED_CORRECT, event_id=event_id, timestamp=f"2026-02-{day:02}"
        )

    old_file = write_raw_file(
        lake,
        "old.json.gz",
        timestamp_at(),
        [make_attempt("old", 1), make_attempt("old", 1), make_attempt("early", 10)],
    )
    write_raw_file(
        lake,
        "new.json.gz",
        timestamp_at(days=8),
        [make_attempt("new", 9), make_attempt("new", 9)],
    )
    load_tables(lake, lake.raw.read(), LoadContext(timestamp_at()))
    write_raw_file(
        lake,
        "late.json.gz",
        timestamp_at(days=14),
        [make_attempt("late", 9), make_attempt("too late", 8)],
    )
    # Deliberately corrupt the file so that reading it again would fail.
    old_file.write_text("not gzip")
    for _ in range(2):
        assert maintenance.rebuild_recent_attempts(
            lake, date(2026, 2, 15), timestamp_at()
        ) == {"2026-02-09"}
        assert sorted(collect_column(lake.attempts.read(), "attempt_id")) == [
            "early",
            "late",
            "new",
            "old",
            "old",
        ]


def test_compaction_preserves_all_lines_without_modifying_source(spark, lake, tmp_path):
    for i in range(12):
        write_raw_file(
            lake, f"{i}.json.gz", timestamp_at(days=i % 2), ["same", f"사과 {i:02}", ""]
        )
    mtimes_before = get_file_mtimes(lake.root)
    target = RawZone(spark, str(tmp_path / "compact"))
    for _ in range(2):
        maintenance.compact_raw_zone(lake.raw, target)
    assert sorted(collect_column(target.read(), "line")) == sorted(
        collect_column(lake.raw.read(), "line")
    )
    assert len(target.read().inputFiles()) == 2
    assert get_file_mtimes(lake.root) == mtimes_before
    audit = sorted(collect_rows(maintenance.audit_compaction(lake.raw, target)))
    assert audit == [("raw/2026/02/01", 6, 12, 7, 54), ("raw/2026/02/02", 6, 12, 7, 54)]


def test_incremental_compaction_copies_new_files_exactly_once_after_failure(
    spark, lake, tmp_path, monkeypatch
):
    target = RawZone(spark, str(tmp_path / "compact"))
    write_raw_file(lake, "a.json.gz", timestamp_at(), ["a"])
    assert (
        maintenance.compact_raw_zone(lake.raw, target, last_day=date(2026, 2, 1)) == 1
    )
    for name, hours in (("earlier", -1), ("later", 1)):
        write_raw_file(lake, f"{name}.json.gz", timestamp_at(hours=hours), [name])

    def fail_on_new_files(_, lines, batch, watermarks):
        if batch.number:
            raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(RawZone, "archive", fail_on_new_files)
        maintenance.compact_raw_zone(lake.raw, target)
    write_raw_file(
        lake,
        "next day.json.gz",
        timestamp_at(days=1),
        ["next day"],
        arrived=timestamp_at(days=-99),
    )
    assert [maintenance.compact_raw_zone(lake.raw, target) for _ in range(2)] == [1, 0]
    assert sorted(collect_column(target.read(), "line")) == [
        "a",
        "earlier",
        "later",
        "next day",
    ]


def test_incremental_reads_return_same_lines_after_compaction(spark, lake, tmp_path):
    for hours in (-12, -7, -6, -2, 0, 0.5, 2, 11.9, 12):
        write_raw_file(
            lake, f"{hours}.json.gz", timestamp_at(hours=hours), [str(hours)]
        )
    target = RawZone(spark, str(tmp_path / "compact"))
    maintenance.compact_raw_zone(lake.raw, target, watermarks=[timestamp_at(hours=1)])
    for interval in pairwise(
        timestamp_at(hours=hours) for hours in (-18, -12, -6, 0, 1, 12)
    ):
        original, compacted = (
            sorted(collect_column(zone.read_landed(*interval), "line"))
            for zone in (lake.raw, target)
        )
        assert compacted == original != []


def test_repaired_events_are_resubmitted_exactly_once_after_failure(
    spark, lake, monkeypatch
):
    def make_quarantine_docs(**lines_by_path):
        rows = [
            (path, json.dumps({"invalid_events": events}))
            for path, events in lines_by_path.items()
        ]
        return make_df(spark, EXPORTED_TABLES["quarantine_docs"], rows)

    def raise_storage_error(*_):
        raise OSError("storage is down")

    # Synthetic data: one event with both repairable defects, and one unrepairable line.
    repairable_event = sent_event(
        event_type=" GAME_START ", timestamp=1769947200, extra={"kept": [None]}
    )
    quarantined_lines = [json.dumps(repairable_event), "oops"]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(RawZone, "append", raise_storage_error)
        reprocess_quarantine(
            lake, make_quarantine_docs(a=quarantined_lines), timestamp_at()
        )
    reprocess_quarantine(
        lake, make_quarantine_docs(a=quarantined_lines), timestamp_at()
    )
    results_table = reprocess_quarantine(
        lake,
        make_quarantine_docs(a=quarantined_lines, b=[json.dumps(repairable_event)]),
        timestamp_at(),
    )

    assert [json.loads(line) for line in collect_column(lake.raw.read(), "line")] == [
        sent_event(extra={"kept": [None]})
    ] * 2
    assert collect_rows(
        results_table.read().filter("status = 'kept'"), "file_path", "position", "line"
    ) == [("a", 2, "oops")]


def test_seed_catalog_is_idempotent(spark, lake, tmp_path):
    (tmp_path / "en.js").write_text(
        """/* "no" */ ["code", ' 사과 ', "code", "Code"] // "no" """
    )
    (tmp_path / "ko.js").write_text("['사과']")
    packs = read_word_packs(
        spark, [(lang, str(tmp_path / f"{lang}.js")) for lang in ("en", "ko")]
    )
    assert [seed_catalog(lake, packs).count() for _ in range(2)] == [4, 0]
    assert set(collect_rows(lake.word_catalog.read())) >= {
        ("52bf764e8832c3fa8b8f5401ea10ef9d66df3a18", "en", "code", 4),
        ("4fb39b515dd5d7fc05ab7ed549e795fa607d5161", "ko", "사과", 2),
    }


def publish_and_read_dashboard(spark, data_dir, output_dir):
    publish_dashboard(
        *read_tables(spark, data_dir, "game_sessions", "word_attempts", "word_catalog"),
        str(output_dir),
    )
    (file,) = Path(output_dir).glob("*.json")
    return json.loads(file.read_text())


def test_dashboard_is_single_document_with_all_columns(
    spark, awkward_dir, empty_dir, tmp_path
):
    document = publish_and_read_dashboard(spark, awkward_dir, tmp_path / "full")
    assert [list(entry) for entry in document["top_rankings"]] == [
        list(SESSIONS_SCHEMA)
    ] * 10
    assert all(
        entry["processing_timestamp"].endswith("Z")
        for entry in document["top_rankings"]
    )
    assert publish_and_read_dashboard(spark, empty_dir, tmp_path / "empty") == {
        "top_rankings": [],
        "word_stats": [],
    }


def test_dashboard_refresh_overwrites_document_only_on_success(
    spark, awkward_dir, empty_dir, tmp_path
):
    assert publish_and_read_dashboard(spark, empty_dir, tmp_path)["top_rankings"] == []
    document = publish_and_read_dashboard(spark, awkward_dir, tmp_path)
    sessions, attempts, catalog = read_tables(
        spark, awkward_dir, "game_sessions", "word_attempts", "word_catalog"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_dashboard(
            sessions.filter("final_score / 0 > 1"), attempts, catalog, str(tmp_path)
        )
    assert json.loads((tmp_path / "dashboard.json").read_text()) == document
    assert len(document["top_rankings"]) == 10
