"""Tests for merges and upserts. The long random words are synthetic payloads that resist shuffle compression."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from tests.building import (
    timestamp_at,
    make_event_log_df,
    make_df,
    make_log_row,
    fill_log_defaults,
    collect_rows,
    collect_column,
    write_tables,
)
from tests.measuring import measure_action
from typetrail.jobs.backfill import build_deduplicated_attempts, upsert_attempts
from typetrail.schemas import ATTEMPTS_SCHEMA, TYPED_CORRECT, TYPED_INCORRECT
from typetrail.session import cached, overridden
from typetrail.sources.day_table import TableLayout
from typetrail.sources.exports import read_table

LOG_ROWS = 1_000


@pytest.fixture
def stored_log(spark, tmp_path):
    events = fill_log_defaults(
        [make_log_row(TYPED_CORRECT, n) for n in range(LOG_ROWS)]
    )
    return read_table(
        spark, write_tables(tmp_path, {"game_events": events}), "game_events"
    )


def test_repeated_upsert_shuffles_each_payload_once(spark, lake):
    words = [Random(seed).randbytes(5_000).hex() for seed in range(50)]
    events = make_event_log_df(
        spark,
        *(
            make_log_row(TYPED_CORRECT, n, event_id=str(n), word=word)
            for n, word in enumerate(words)
        ),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source_df = upsert_attempts(lake, events, timestamp_at())
        metrics = measure_action(
            spark,
            lambda: upsert_attempts(lake, events, timestamp_at())
            .select("attempt_id")
            .collect(),
        )
    assert 0.5 < metrics.shuffled_bytes / sum(map(len, words)) < 1.5
    assert sorted(collect_rows(source_df)) == sorted(collect_rows(lake.attempts.read()))
    assert set(collect_rows(source_df, "attempt_id", "matched_word")) == {
        (str(n), word) for n, word in enumerate(words)
    }


def test_collecting_upserted_ids_does_not_rescan_event_log(spark, lake, stored_log):
    source_df = upsert_attempts(lake, stored_log, timestamp_at())
    assert measure_action(spark, source_df.select("attempt_id").collect).rows_read == 0
    assert sorted(collect_column(source_df, "attempt_id")) == sorted(
        collect_column(stored_log, "event_id")
    )
    assert not build_deduplicated_attempts(stored_log).storageLevel.useMemory


def test_upserts_reuse_attempts_cached_by_caller(spark, lake, stored_log):
    with cached(build_deduplicated_attempts(stored_log)):
        upsert_attempts(lake, stored_log, timestamp_at())
        metrics = measure_action(
            spark, lambda: upsert_attempts(lake, stored_log, timestamp_at(1))
        )
    # Only the target table is scanned; it now has one row per event log row.
    assert LOG_ROWS <= metrics.rows_read < 1.5 * LOG_ROWS
    assert (
        collect_column(lake.attempts.read(), "processing_timestamp")
        == [timestamp_at()] * LOG_ROWS
    )


def test_upsert_handles_null_ids_duplicates_and_empty_log(spark, lake):
    lake.attempts.append(
        make_df(
            spark,
            ATTEMPTS_SCHEMA,
            [
                {"attempt_id": attempt_id}
                for attempt_id in (None, None, "a", "a", "b", "b")
            ],
        )
    )
    assert (
        collect_column(
            upsert_attempts(lake, make_event_log_df(spark), timestamp_at()),
            "attempt_id",
        )
        == []
    )
    events = make_event_log_df(
        spark,
        make_log_row(TYPED_INCORRECT, 0, event_id=None, attempted=""),
        make_log_row(TYPED_CORRECT, 1, event_id=None),
        make_log_row(None, 2, event_id="a"),
        make_log_row(TYPED_CORRECT, 3, event_id="a"),
        make_log_row(TYPED_CORRECT, 4, event_id="b", timestamp=None, metadata=None),
    )
    for merge_count in (1, 2):
        # A null merge key never matches a target row, so every merge inserts that row again.
        expected = Counter(
            {(None, False, ""): merge_count, ("a", None, None): 2, ("b", True, None): 1}
        )
        source_df = upsert_attempts(lake, events.union(events), timestamp_at())
        assert Counter(collect_column(source_df, "attempt_id")) == Counter([None, "b"])
        assert (
            Counter(
                collect_rows(
                    lake.attempts.read(), "attempt_id", "was_correct", "attempted_word"
                )
            )
            == expected
        )


def test_merge_detects_minimal_value_changes(spark, lake):
    layout = TableLayout(
        {
            "id": "int",
            "time": "timestamp",
            "a": "string",
            "b": "string",
            "ratio": "double",
        },
        "time",
    )
    base_row = {"time": timestamp_at(), "a": "x", "b": None, "ratio": 0.3}
    updates = [
        {},
        {"time": timestamp_at() + timedelta(microseconds=1)},
        {"b": ""},
        {"a": None, "b": "x"},
        {"ratio": 0.1 + 0.2},
    ]
    table = lake.table("things", layout)
    table.append(
        make_df(
            spark, layout.schema, [base_row | {"id": n} for n in range(len(updates))]
        )
    )
    source_df = make_df(
        spark,
        layout.schema,
        [base_row | {"id": n} | update for n, update in enumerate(updates)],
    )
    assert table.merge(source_df, ["id"]) == 4
    assert sorted(collect_rows(table.read())) == sorted(collect_rows(source_df))
