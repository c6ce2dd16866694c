"""Tests for reports, trends and checks on the curated tables, with hand-computed expected values."""

from datetime import date

import pytest

from tests.building import (
    timestamp_at,
    make_event_log_df,
    make_df,
    make_log_row,
    collect_rows,
)
from typetrail.operators import (
    catalog,
    conform,
    curation,
    dashboard,
    dedup,
    reports,
    trends,
)
from typetrail.schemas import (
    ATTEMPTS_SCHEMA,
    GAME_OVER,
    GAME_START,
    SESSIONS_SCHEMA,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WORD_CATALOG_SCHEMA,
    WORD_MISSED,
    WORD_SPAWN,
)

FIRST, SECOND = date(2026, 2, 1), date(2026, 2, 2)


def table(spark, schema, columns, *rows):
    return make_df(
        spark, schema, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


@pytest.fixture
def sessions(spark):
    return table(
        spark,
        SESSIONS_SCHEMA,
        "session_id country language final_score words_typed words_missed",
        ("a", "KR", "ko", 10, 2, 1),
        ("a", "KR", "ko", 30, 4, 10),
        ("b", "KR", "en", None, None, 0),
        ("c", None, "en", 5, 1, None),
        ("c", None, None, None, 0, 0),
    )


@pytest.fixture
def attempts(spark):
    return table(
        spark,
        ATTEMPTS_SCHEMA,
        "attempt_id session_id timestamp was_correct attempted_word closest_match intended_word visible_words_count",
        ("1", "a", timestamp_at(), True, "red", None, None, 1),
        ("2", "a", timestamp_at(), False, "Rwd", "red", "red", 2),
        ("2", "a", timestamp_at(), False, "Rwd", "red", "red", 2),
        ("3", "b", timestamp_at(days=1), False, "re", "red", "red", 5),
        ("4", "z", timestamp_at(days=1), False, "bwd", None, "bed", None),
    )


@pytest.fixture
def words(spark):
    return table(
        spark,
        WORD_CATALOG_SCHEMA,
        "lang word",
        ("en", "red"),
        ("en", "red"),
        ("en", "blue"),
        ("ko", "사과"),
    )


def test_session_reports(sessions):
    assert collect_rows(reports.players_by_country(sessions)) == [("KR", 2), (None, 1)]
    assert dict(collect_rows(reports.avg_score_by_language(sessions))) == {
        "ko": 20,
        "en": 5,
        None: None,
    }
    assert collect_rows(reports.session_totals(sessions)) == [(5, 1, 7, 11)]


def test_attempt_reports(attempts):
    assert sorted(collect_rows(reports.attempts_by_correctness(attempts))) == [
        (False, 4, 3.0),
        (True, 1, 1.0),
    ]
    assert collect_rows(reports.avg_visible_on_mistakes(attempts)) == [(3.0,)]
    assert collect_rows(reports.common_mistakes(attempts, 2)) == [
        ("Rwd", "red", 2),
        ("bwd", None, 1),
    ]
    assert sorted(collect_rows(reports.character_confusions(attempts))) == [
        ("d", "", 1, 1),
        ("e", "w", 3, 2),
    ]


def test_multiple_games_per_session_fan_out_joined_reports(sessions, attempts):
    assert sorted(collect_rows(reports.correctness_by_country(sessions, attempts))) == [
        ("KR", False, 5),
        ("KR", True, 2),
    ]
    assert collect_rows(reports.sessions_without_attempts(sessions, attempts)) == [
        ("c",),
        ("c",),
    ]


def test_error_rates_deduplicate_sessions_and_attempts(sessions, attempts):
    assert set(collect_rows(trends.error_rates(attempts, sessions))) == {
        ("day_country", FIRST, "KR", 2, 1, 0.5),
        ("day_country", SECOND, "KR", 1, 1, 1.0),
        ("day_country", SECOND, "UNKNOWN", 1, 1, 1.0),
        ("day", FIRST, None, 2, 1, 0.5),
        ("day", SECOND, None, 2, 2, 1.0),
        ("country", None, "KR", 3, 2, 2 / 3),
        ("country", None, "UNKNOWN", 1, 1, 1.0),
        ("all", None, None, 4, 3, 0.75),
    }


def test_events_are_counted_by_utc_day(spark):
    midnight_offset = 12 * 3600
    rows = [
        make_log_row(GAME_OVER, 0),
        make_log_row(GAME_START, 0),
        make_log_row(GAME_START, midnight_offset - 1),
        make_log_row(GAME_OVER, midnight_offset),
    ]
    counts_df = reports.daily_event_counts(make_event_log_df(spark, *rows))
    assert collect_rows(counts_df) == [
        (SECOND, GAME_OVER, 1),
        (FIRST, GAME_START, 2),
        (FIRST, GAME_OVER, 1),
    ]


def test_frequent_incorrect_attempts_requires_at_least_eleven_attempts(spark):
    rows = [(TYPED_INCORRECT, "ten", 0.5)] * 10 + [(TYPED_CORRECT, "ten", None)]
    rows += [(TYPED_INCORRECT, "eleven", ratio) for ratio in (None, *[0.25, 0.75] * 5)]
    events_df = make_event_log_df(
        spark,
        *(
            make_log_row(event_type, 0, attempted=text, match_ratio=ratio)
            for event_type, text, ratio in rows
        ),
    )
    assert collect_rows(
        reports.frequent_incorrect(curation.flatten_events(events_df))
    ) == [("eleven", None, 0.5, 11)]


def test_word_difficulty(spark, words):
    events_df = make_event_log_df(
        spark,
        *(
            make_log_row(TYPED_CORRECT, 0, word="red", time_to_type_ms=duration_ms)
            for duration_ms in (100, 301, -5)
        ),
        *(
            make_log_row(WORD_MISSED, 0, word=word)
            for word in ("red", "blue", "unlisted")
        ),
        make_log_row(WORD_MISSED, 1, word="red", event_id="e3"),
        *(
            make_log_row(TYPED_INCORRECT, 0, intended_word=word)
            for word in ("red", "사과")
        ),
    )
    assert sorted(collect_rows(trends.word_difficulty(events_df, words))) == [
        ("en", "blue", 0, 1, 0, 1.0, None, 1),
        ("en", "red", 3, 1, 1, 0.25, 200.5, 2),
    ]


def test_speed_trends_use_seven_day_rolling_window(spark, words):
    typed_words = [
        (0, "red", 1000),
        (6, "blue", 1000),
        (6, "blue", 2000),
        (7, "red", 3000),
        (7, "red", 0),
    ]
    events_df = make_event_log_df(
        spark,
        *(
            make_log_row(TYPED_CORRECT, day * 86_400, word=word, time_to_type_ms=ms)
            for day, word, ms in typed_words
        ),
    )
    assert sorted(collect_rows(trends.speed_trends(events_df, words))) == [
        (FIRST, "en", 1, 180.0, 180.0),
        (date(2026, 2, 7), "en", 2, 160.0, 165.0),
        (date(2026, 2, 8), "en", 1, 60.0, 110.0),
    ]


def test_lateness_thresholds_are_exclusive(spark):
    delays = [-1, 0, 6 * 3600, 6 * 3600 + 1, 7 * 86_400, 7 * 86_400 + 1]
    events_df = make_event_log_df(
        spark,
        *(
            make_log_row(WORD_SPAWN, -delay, arrival_ts=timestamp_at())
            for delay in delays
        ),
    )
    assert collect_rows(trends.arrival_lateness(events_df)) == [
        (FIRST, 6, 1, 3, 1, 21_600_000, 604_801_000, 604_801_000)
    ]


def test_word_stats_report_includes_all_finite_ratios(spark, words):
    ratios_by_word = {
        "red": [1e15, 0.5],
        "blue": [1e308, 0.9, -1e308, float("inf"), float("nan"), None],
        "사과": [-(2.0**200)],
    }
    rows = [
        (word, ratio) for word, ratios in ratios_by_word.items() for ratio in ratios
    ]
    report_df = dashboard.word_stats_report(
        table(spark, ATTEMPTS_SCHEMA, "intended_word match_ratio", *rows), words
    )
    assert sorted(collect_rows(report_df, "word", "tries", "accuracy")) == [
        ("blue", 6, "30.0%"),
        ("red", 4, "50000000000000025.0%"),
        ("사과", 1, f"-{100 * 2**200}.0%"),
    ]


def test_catalog_gaps(spark, words):
    spawned_words = [
        ("s1", "red"),
        ("s1", "Red"),
        ("s1", "Red"),
        ("s2", "Red"),
        ("s2", "사과"),
    ]
    events_df = make_event_log_df(
        spark,
        *(
            make_log_row(WORD_SPAWN, 0, session_id, word=word)
            for session_id, word in spawned_words
        ),
    )
    gaps_df = catalog.find_catalog_gaps(events_df, words)
    assert sorted(collect_rows(gaps_df)) == [
        ("Red", "not_in_catalog", 3, 2),
        ("blue", "never_played", 0, 0),
    ]


def test_deduplicate_sessions_keeps_one_row_per_game(spark):
    rows = [
        ("s", timestamp_at(start), timestamp_at(end), end)
        for start in (0, 100)
        for end in (90, 190)
    ] + [("s", timestamp_at(300), None, None)]
    sessions_df = table(
        spark,
        SESSIONS_SCHEMA,
        "session_id game_start_timestamp game_over_timestamp final_score",
        *rows,
    )
    games = collect_rows(
        curation.deduplicate_sessions(sessions_df),
        "game_start_timestamp",
        "final_score",
        "rows_before",
    )
    assert sorted(games) == [(timestamp_at(0), 90, 2), (timestamp_at(100), 190, 2)]


def test_reconciliation_finds_missing_extra_and_duplicate_attempts(spark, attempts):
    event_keys = [("a", "2"), ("a", "9"), ("b", "3"), ("b", "3")]
    events_df = make_event_log_df(
        spark,
        *(
            make_log_row(TYPED_CORRECT, 0, session_id, event_id=event_id)
            for session_id, event_id in event_keys
        ),
    )
    assert sorted(collect_rows(curation.reconcile_attempts(events_df, attempts))) == [
        ("a", 1, 1, 1, 1, False),
        ("b", 1, 0, 0, 0, True),
        ("z", 0, 0, 1, 0, False),
    ]


def test_duplicates_are_counted_by_cause(spark):
    original_row = make_log_row(GAME_START, 0, event_id="x", line_id=1)
    resent_rows = [
        original_row | {"line_id": line_id, "arrival_ts": timestamp_at(days=1)}
        for line_id in (2, 3)
    ]
    events_df = make_event_log_df(
        spark,
        *[original_row] * 4,
        *resent_rows,
        make_log_row(GAME_OVER, 5, event_id="x"),
        make_log_row(GAME_OVER, 5),
    )
    assert collect_rows(dedup.duplicate_causes(events_df)) == [(FIRST, 2, 3, 2, 1)]


def test_conform_sessions_flags_int32_overflow_and_missing_end_timestamp(spark):
    rows = [
        ("s", timestamp_at(), 2**31 - 1, 1.5, timestamp_at()),
        ("s", None, 2**31, None, timestamp_at()),
    ]
    columns = (
        "session_id game_over_timestamp final_score final_speed processing_timestamp"
    )
    conformed_df = conform.conform_sessions(
        table(spark, SESSIONS_SCHEMA, columns, *rows)
    )
    assert {("final_score", "int"), ("final_speed", "float")} < set(conformed_df.dtypes)
    assert collect_rows(conformed_df, "final_score", "conforms", "violations") == [
        (2**31 - 1, True, None),
        (None, False, "game_over_timestamp,final_score"),
    ]


def test_conform_attempts_accepts_json_or_comma_separated_visible_words(spark):
    rows = [
        ("e", "s", timestamp_at(), True, timestamp_at(), visible_words)
        for visible_words in ('["a,b","c"]', "a,b", "", None, '["a", 1]')
    ]
    columns = (
        "attempt_id session_id timestamp was_correct processing_timestamp visible_words"
    )
    attempts_df = table(
        spark,
        ATTEMPTS_SCHEMA,
        columns,
        *rows,
        ("e", "s", None, True, timestamp_at(), None),
    )
    conformed_df = curation.arrays_to_json(conform.conform_attempts(attempts_df))
    assert collect_rows(conformed_df, "visible_words", "violations") == [
        ('["a,b","c"]', None),
        ('["a","b"]', None),
        ("[]", None),
        (None, None),
        (None, "visible_words"),
        (None, "timestamp"),
    ]
