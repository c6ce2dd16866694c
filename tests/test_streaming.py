"""Each stream receives shuffled input in batches, restarts after each batch and reprocesses one of them."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables, game_events
from tests.building import (
    make_arrow_table,
    timestamp_at,
    make_df,
    write_raw_file,
    make_log_row,
    fill_log_defaults,
    collect_rows,
    sent_event,
    collect_column,
)
from tests.measuring import measure_stream
from typetrail import schemas
from typetrail.jobs.reprocess import get_unresolved_quarantine_lines
from typetrail.operators.dashboard import word_stats
from typetrail.operators.games import game_totals
from typetrail.operators.uploads import uploads_to_lines
from typetrail.schemas import (
    EVENT_LOG_SCHEMA,
    GAME_OVER,
    GAME_START,
    TYPED_CORRECT,
    WORD_SPAWN,
)
from typetrail.session import overridden
from typetrail.sources.exports import EXPORTED_TABLES, read_parquet_stream
from typetrail.streaming import loads, monitors, outcomes, scoreboard, sittings

EVENTS = game_events(Random(5), 400)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    # NOTE: The patched name must match what these modules import; runner now calls it COMPACT_AFTER.
    for module in (loads, outcomes, scoreboard):
        monkeypatch.setattr(module, "COMPACT_AFTER", 1)


def delete_last_commit(lake):
    """Simulate a crash after the outputs were written but before the checkpoint was committed."""
    commit = max(Path(lake.root).glob("state/*/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Provide a function that processes one batch in a new run of a stream and returns its metrics."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(start_stream, rows, schema=EVENT_LOG_SCHEMA):
        pq.write_table(
            make_arrow_table(schema, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return measure_stream(
            spark,
            start_stream(
                lake, read_parquet_stream(spark, str(input_dir), schemas.to_ddl(schema))
            ),
        )

    return run_batch


@pytest.fixture
def replay(lake, deliver):
    def run_batches(start_stream, rows=EVENTS, schema=EVENT_LOG_SCHEMA):
        for batch_index in range(3):
            deliver(start_stream, rows[batch_index::3], schema)
            if batch_index == 1:
                delete_last_commit(lake)

    return run_batches


def get_session_timestamps(event_type):
    return {
        (event["session_id"], event["timestamp"])
        for event in EVENTS
        if event["event_type"] == event_type
    }


def test_uploads_are_ingested_exactly_once(spark, lake, replay):
    uploads = generate_edge_case_tables(6)["uploads"]
    replay(loads.start_ingest, uploads, schemas.UPLOADS_SCHEMA)
    expected = collect_column(
        uploads_to_lines(make_df(spark, schemas.UPLOADS_SCHEMA, uploads)), "line"
    )
    assert sorted(collect_column(lake.raw.read(), "line")) == sorted(expected)


def test_continuous_load_pairs_events_across_batches(lake):
    # Each file is weeks older than the previous one; "oops" is a synthetic malformed line.
    batches = [
        [GAME_OVER, TYPED_CORRECT],
        [GAME_START, GAME_START, GAME_OVER, TYPED_CORRECT],
        [GAME_START, GAME_OVER],
    ]
    for batch_index, event_types in enumerate(batches):
        write_raw_file(
            lake,
            "a.json.gz",
            timestamp_at(days=-20 * batch_index),
            [*map(sent_event, event_types), "oops"],
        )
        loads.start_load(lake).awaitTermination()
        if batch_index == 1:
            delete_last_commit(lake)
    outputs = (lake.sessions.read(), lake.attempts.read(), lake.quarantine.records())
    assert [df.count() for df in outputs] == [9, 2, 3]


def test_continuous_load_does_not_reread_written_attempts(spark, lake):
    lines = [sent_event(TYPED_CORRECT)] * 1_000
    write_raw_file(lake, "a.json.gz", timestamp_at(), lines)
    metrics = measure_stream(spark, loads.start_load(lake))
    # The lines are read once for the stream's state and once for the tables.
    assert len(lines) <= metrics.rows_read < 2.5 * len(lines)
    assert lake.attempts.read().count() == len(lines)


def test_continuous_load_handles_escapes_nulls_duplicates_and_blank_lines(lake):
    start_line = json.dumps(sent_event(GAME_START)).replace(
        "game_start", r"game\u005fstart"
    )
    game_over_line = json.dumps(sent_event(GAME_OVER)).replace(
        "game_over", r"game\u005Fover"
    )
    # Synthetic invalid lines that the load must quarantine.
    invalid_lines = [
        "null",
        r"game_\u00",
        *(sent_event(GAME_OVER, session_id=session_id) for session_id in (None, "")),
    ]
    for day, lines in enumerate(
        [[start_line, "", start_line], invalid_lines, [" "], [game_over_line]]
    ):
        write_raw_file(lake, "a.json.gz", timestamp_at(days=day), lines)
        loads.start_load(lake).awaitTermination()
    assert collect_column(lake.sessions.read(), "session_id") == ["s1", "s1"]
    assert lake.quarantine.records().count() == len(invalid_lines)


def test_deduplicates_by_event_id(lake, replay):
    replay(loads.start_dedup)
    columns = ("event_id", "line_id", "session_id", "event_type", "timestamp")
    deduplicated_rows = collect_rows(loads.passed_events(lake).read(), *columns)
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {event["event_id"] for event in EVENTS}
    )
    assert set(deduplicated_rows) <= {
        tuple(event[name] for name in columns) for event in EVENTS
    }


def test_hourly_counts(lake, replay):
    replay(monitors.start_event_counts)
    counts = Counter(
        (e["timestamp"].replace(minute=0, second=0, microsecond=0), e["event_type"])
        for e in EVENTS
    )
    assert sorted(
        collect_rows(monitors.hourly_event_counts_table(lake).read())
    ) == sorted((*key, n) for key, n in counts.items())


def test_live_word_stats_match_batch_query(spark, lake, replay):
    tables = generate_edge_case_tables(7)
    attempts_df = make_df(spark, schemas.ATTEMPTS_SCHEMA, tables["word_attempts"])
    catalog_df = make_df(spark, schemas.WORD_CATALOG_SCHEMA, tables["word_catalog"])
    replay(
        lambda lake, df: monitors.start_word_stats(lake, df, catalog_df),
        tables["word_attempts"],
        schemas.ATTEMPTS_SCHEMA,
    )
    expected = [
        pytest.approx(row)
        for row in sorted(collect_rows(word_stats(attempts_df, catalog_df)))
    ]
    assert sorted(collect_rows(monitors.live_word_stats_table(lake).read())) == expected


def test_live_leaderboard(lake, replay):
    replay(monitors.start_leaderboard)
    game_overs = [
        e
        for e in EVENTS
        if e["event_type"] == GAME_OVER
        and (e["metadata"] or {}).get("final_score") is not None
    ]
    top_scores = sorted(
        {
            (
                -e["metadata"]["final_score"],
                e["timestamp"],
                e["event_id"],
                e["session_id"],
            )
            for e in game_overs
        }
    )[:10]
    expected = [
        (rank, event_id, session_id, ts, -score)
        for rank, (score, ts, event_id, session_id) in enumerate(top_scores, start=1)
    ]
    assert collect_rows(monitors.live_leaderboard_table(lake).read()) == expected


def test_alert_windows_slide_hourly(lake, replay, caplog):
    # "oops" is a synthetic malformed line.
    arrivals = [
        (timestamp_at(hours=5), "oops"),
        (timestamp_at(), json.dumps(sent_event())),
        (timestamp_at(hours=5), "oops"),
    ]
    lines = [
        ("a.json.gz", line_number, *row) for line_number, row in enumerate(arrivals)
    ]
    replay(monitors.start_validation_alerts, lines, EXPORTED_TABLES["raw_lines"])
    assert collect_rows(monitors.validation_windows_table(lake).read()) == [
        *((timestamp_at(hours=hour), 1, 0, "ok") for hour in range(-5, 0)),
        (timestamp_at(), 3, 2, "critical"),
        *((timestamp_at(hours=hour), 2, 2, "critical") for hour in range(1, 6)),
    ]
    assert "CRITICAL" in {record.levelname for record in caplog.records}


def test_sittings_match_brute_force(lake, replay):
    replay(sittings.start_sittings)
    sittings.release_held_sittings(lake)
    expected = []
    for session_id, ts, event_type in sorted(
        (e["session_id"], e["timestamp"], e["event_type"]) for e in EVENTS
    ):
        if (
            not expected
            or expected[-1][0] != session_id
            or ts - expected[-1][2] > timedelta(minutes=5)
        ):
            expected.append((session_id, ts, ts, 0, 0, 0))
        _, first_ts, _, event_count, start_count, end_count = expected[-1]
        expected[-1] = (
            session_id,
            first_ts,
            ts,
            event_count + 1,
            start_count + (event_type == GAME_START),
            end_count + (event_type == GAME_OVER),
        )
    assert sorted(collect_rows(sittings.read_released_sittings(lake))) == expected


def test_sitting_is_held_released_and_reopened(lake, deliver):
    first_event, second_event, other_session_event, late_event, last_event = (
        fill_log_defaults(
            [
                make_log_row(WORD_SPAWN, 0),
                make_log_row(WORD_SPAWN, 600),
                make_log_row(WORD_SPAWN, 2000, "other"),
                make_log_row(WORD_SPAWN, 300, arrival_ts=timestamp_at(2001)),
                make_log_row(WORD_SPAWN, 2200, "other", arrival_ts=timestamp_at(3000)),
            ]
        )
    )
    released_event_counts = []
    for batch in (
        [first_event],
        [second_event, other_session_event],
        [late_event],
        [last_event],
    ):
        deliver(sittings.start_sittings, batch)
        released_event_counts.append(
            collect_column(sittings.read_released_sittings(lake), "events")
        )
    assert released_event_counts == [[], [1, 1], [], [3]]


def test_game_outcomes_match_brute_force(lake, replay):
    replay(outcomes.start_game_outcomes)
    expected = []
    for session_id, start in get_session_timestamps(GAME_START):
        deadline = start + timedelta(seconds=95)
        end_times = [
            end
            for end_session_id, end in get_session_timestamps(GAME_OVER)
            if end_session_id == session_id and start < end <= deadline
        ]
        expected.append(
            (session_id, start, min(end_times, default=None), not end_times)
        )
    assert sorted(collect_rows(outcomes.game_outcomes(lake))) == sorted(expected)


def test_game_spanning_midnight_is_not_abandoned_before_timeout(lake, deliver):
    midnight = 12 * 3600
    game_start, game_over = fill_log_defaults(
        [make_log_row(GAME_START, midnight - 1), make_log_row(GAME_OVER, midnight + 94)]
    )
    deliver(outcomes.start_game_outcomes, [game_start])
    assert [
        collect_column(
            outcomes.game_outcomes(lake, timestamp_at(midnight + n)), "abandoned"
        )
        for n in (94, 95)
    ] == [[], [True]]
    deliver(outcomes.start_game_outcomes, [game_over])
    assert collect_column(outcomes.game_outcomes(lake), "abandoned") == [False]


def test_scoreboard_matches_latest_game_in_batch_totals(spark, lake, replay):
    replay(scoreboard.start_scoreboard)
    totals_df = game_totals(make_df(spark, EVENT_LOG_SCHEMA, EVENTS)).selectExpr(
        "*", "agrees IS NOT NULL AS finished"
    )
    metric_columns = ("score", "words_typed", "words_missed", "finished")
    latest_games = {
        row[0]: row
        for row in sorted(
            collect_rows(totals_df, "session_id", "game_no", *metric_columns)
        )
    }
    current_games = collect_rows(
        scoreboard.read_current_games(lake), "session_id", "games", *metric_columns
    )
    assert sorted(current_games) == list(latest_games.values())


def test_earlier_duplicate_retracts_game_start(lake, deliver):
    events = fill_log_defaults(
        [
            make_log_row(GAME_START, 0),
            make_log_row(TYPED_CORRECT, 1, word="abc", current_speed=2.0),
            make_log_row(GAME_START, 200_000, event_id="second"),
            make_log_row(GAME_START, 0, "s2", event_id="only"),
            *(
                make_log_row(WORD_SPAWN, -200_000, "s3", event_id=event_id)
                for event_id in ("second", "only")
            ),
        ]
    )
    deliver(scoreboard.start_scoreboard, events[:4])
    assert sorted(
        collect_rows(scoreboard.read_current_games(lake), "games", "score")
    ) == [(1, 0), (2, 0)]
    deliver(scoreboard.start_scoreboard, events[4:])
    assert collect_rows(scoreboard.read_current_games(lake)) == [
        ("s1", 1, timestamp_at(), 6, 1, 0, False)
    ]


@pytest.mark.parametrize("is_hot", [False, True])
def test_scoreboard_rereads_only_scoring_events_at_most_twice(
    lake, deliver, request, is_hot
):
    if is_hot:
        request.getfixturevalue("small_tasks")
    typed_events = [
        make_log_row(TYPED_CORRECT, n, word="abc", current_speed=1.0)
        for n in range(1, 501)
    ]
    events = fill_log_defaults(
        [
            make_log_row(GAME_START, 0),
            *typed_events,
            *(make_log_row(WORD_SPAWN, n) for n in range(500)),
        ]
    )
    metrics = deliver(scoreboard.start_scoreboard, events)
    assert collect_rows(scoreboard.read_current_games(lake)) == [
        ("s1", 1, timestamp_at(), 1500, 500, 0, False)
    ]
    assert len(events) < metrics.rows_read < len(events) + 2.5 * len(typed_events)


def test_scoreboard_handles_nulls_duplicates_and_non_scoring_batches(lake, deliver):
    *initial_events, spawn_event, null_type_event, earlier_duplicate = (
        fill_log_defaults(
            [
                make_log_row(GAME_START, 0),
                make_log_row(GAME_START, 0, None),
                make_log_row(TYPED_CORRECT, 1, word=None, current_speed=2.0),
                make_log_row(
                    TYPED_CORRECT, 2, event_id=None, word="a", current_speed=1.0
                ),
                make_log_row(
                    TYPED_CORRECT, 3, event_id="lost", word="a", current_speed=10.0
                ),
                make_log_row(WORD_SPAWN, 5, event_id="won"),
                make_log_row(WORD_SPAWN, 6),
                make_log_row(None, 2, event_id="lost"),
                make_log_row(
                    TYPED_CORRECT, 4, event_id="won", word="a", current_speed=100.0
                ),
            ]
        )
    )
    batches = [
        (initial_events * 2, 11, 3),
        ([], 11, 3),
        ([spawn_event], 11, 3),
        ([null_type_event], 1, 2),
        ([earlier_duplicate] * 2, 101, 3),
    ]
    for rows, expected_score, expected_word_count in batches:
        deliver(scoreboard.start_scoreboard, rows)
        current_games = collect_rows(
            scoreboard.read_current_games(lake),
            "session_id",
            "games",
            "score",
            "words_typed",
        )
        assert Counter(current_games) == Counter(
            [("s1", 1, expected_score, expected_word_count), (None, 1, None, None)]
        )


def corrupt_partitions(lake, table, *days):
    """Corrupt the files in a table's given day partitions so that a stream fails if it reads one."""
    files = [
        file
        for day in days
        for file in Path(lake.root).glob(
            f"tables/{table}/*/day={timestamp_at(days=day):%F}/*.parquet"
        )
    ]
    assert len(files) >= len(days)
    for file in files:
        file.write_text("damaged for the test")


def test_continuous_load_reads_only_partitions_of_affected_sessions(lake):
    for day in range(20):
        write_raw_file(
            lake,
            "old.json.gz",
            timestamp_at(days=day),
            [sent_event(GAME_START, session_id=f"s{day}")],
        )
    loads.start_load(lake).awaitTermination()
    corrupt_partitions(lake, "loaded_boundaries", *range(1, 20))
    for session_id in ("a", "b", "c"):
        game_events = [
            sent_event(event_type, session_id=session_id)
            for event_type in (GAME_START, GAME_OVER)
        ]
        write_raw_file(
            lake, f"{session_id}.json.gz", timestamp_at(days=40), game_events
        )
        loads.start_load(lake).awaitTermination()
    escaped_line = json.dumps(sent_event(GAME_OVER, session_id="s0")).replace(
        "game_over", r"\u0067ame_over"
    )
    write_raw_file(lake, "late.json.gz", timestamp_at(days=41), [escaped_line])
    loads.start_load(lake).awaitTermination()
    assert sorted(collect_column(lake.sessions.read(), "session_id")) == [
        "a",
        "b",
        "c",
        "s0",
    ]


def test_scoreboard_prunes_partitions_with_clock_skew_and_duplicate_start(
    lake, deliver
):
    seconds_per_day = 86_400
    *initial_events, clock_skewed_start, new_session_event, existing_session_event = (
        fill_log_defaults(
            [
                *(
                    make_log_row(GAME_START, n * seconds_per_day, f"s{n}")
                    for n in range(10)
                ),
                make_log_row(GAME_START, -999 * seconds_per_day, "new"),
                make_log_row(
                    TYPED_CORRECT,
                    20 * seconds_per_day,
                    "new",
                    word="abc",
                    current_speed=2.0,
                ),
                make_log_row(
                    TYPED_CORRECT,
                    20 * seconds_per_day,
                    "s0",
                    word="ab",
                    current_speed=1.0,
                ),
            ]
        )
    )
    deliver(scoreboard.start_scoreboard, initial_events)
    for table in ("scoreboard", "scoreboard_ledger"):
        corrupt_partitions(lake, table, *range(1, 10))
    deliver(
        scoreboard.start_scoreboard,
        [
            clock_skewed_start,
            new_session_event,
            existing_session_event,
            initial_events[0] | {"arrival_ts": timestamp_at(-1)},
        ],
    )
    scoreboard_df = lake.table("scoreboard", scoreboard.BOARD).read(
        {f"{timestamp_at(days=n):%F}" for n in (-999, 0)}
    )
    assert sorted(collect_rows(scoreboard_df, "session_id", "games", "score")) == [
        ("new", 1, 6),
        ("s0", 1, 2),
    ]


def test_sittings_stream_prunes_partitions_with_clock_skew(lake, deliver):
    spawn_events = [
        make_log_row(WORD_SPAWN, day * 86_400, "kiosk")
        for day in (*range(11), -999, 0, 20)
    ]
    *initial_events, clock_skewed_event, late_event, current_event = fill_log_defaults(
        spawn_events
    )
    deliver(sittings.start_sittings, initial_events)
    corrupt_partitions(lake, "sittings", *range(2, 10))
    deliver(sittings.start_sittings, [clock_skewed_event, late_event, current_event])
    days = {f"{timestamp_at(days=n):%F}" for n in (-999, 0, 1)}
    stored_rows = collect_rows(
        lake.table("sittings", sittings.SITTINGS).read(days),
        "first_timestamp",
        "events",
    )
    assert sorted(stored_rows) == [
        (timestamp_at(days=-999), 1),
        (timestamp_at(), 2),
        (timestamp_at(days=1), 1),
    ]


def test_late_event_merges_into_closed_multi_day_sitting(lake, deliver):
    *multi_day_events, other_session_event, late_event = fill_log_defaults(
        [
            *(make_log_row(WORD_SPAWN, 300 * n) for n in range(900)),
            make_log_row(WORD_SPAWN, 10**6, "other"),
            make_log_row(WORD_SPAWN, 1),
        ]
    )
    deliver(sittings.start_sittings, [*multi_day_events, other_session_event])
    assert collect_column(sittings.read_released_sittings(lake), "events") == [900]
    deliver(sittings.start_sittings, [late_event, other_session_event])
    assert collect_column(sittings.read_released_sittings(lake), "events") == [901]


def test_state_store_contains_only_catalog_words(spark, lake, deliver):
    catalog_df = make_df(
        spark, schemas.WORD_CATALOG_SCHEMA, [("id", "en", "word 0", 6)]
    )
    attempts = [{"intended_word": f"word {i}"} for i in range(50)]
    deliver(
        lambda lake, df: monitors.start_word_stats(lake, df, catalog_df),
        attempts,
        schemas.ATTEMPTS_SCHEMA,
    )
    state_df = spark.read.format("statestore").load(lake.state_folder("word_stats"))
    assert collect_column(state_df, "key.intended_word") == ["word 0"]


def test_recovery_is_idempotent_and_pairs_repaired_events_with_existing_events(lake):
    # Synthetic data: events from a faulty release, plus one unrecoverable line.
    invalid_lines = [
        sent_event(GAME_OVER, event_type="GAME_OVER "),
        sent_event(TYPED_CORRECT, timestamp=1769947200),
        "oops",
    ]
    write_raw_file(
        lake, "a.json.gz", timestamp_at(), [sent_event(GAME_START), *invalid_lines]
    )
    with pytest.raises(ValueError, match="not filled by the continuous load"):
        loads.recover_quarantined_events(lake)
    loads.start_load(lake).awaitTermination()
    for _ in range(2):
        loads.recover_quarantined_events(lake)
        assert (lake.sessions.read().count(), lake.attempts.read().count()) == (1, 1)
        assert collect_column(get_unresolved_quarantine_lines(lake), "line") == ["oops"]
