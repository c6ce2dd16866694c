"""Gameplay operator tests with hand-computed expected results."""

import pytest

from tests.building import (
    timestamp_at,
    make_event_log_df,
    make_df,
    make_log_row,
    collect_rows,
    collect_column,
)
from typetrail.operators import curation, games, grading, reports, screen
from typetrail.schemas import (
    GAME_OVER,
    GAME_START,
    SESSIONS_SCHEMA,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WORD_MISSED,
    WORD_SPAWN,
)


@pytest.fixture
def one_game(spark):
    visible_words = ["bolt", "blue"]
    reported_totals = {
        "final_score": 4,
        "words_typed": 1,
        "words_missed": 1,
        "active_play_time_ms": 90_000,
    }
    return make_event_log_df(
        spark,
        make_log_row(GAME_START, 0, page_dwell_time_ms=2000),
        make_log_row(WORD_SPAWN, 1, word="bolt"),
        make_log_row(WORD_SPAWN, 3, word="blue"),
        make_log_row(
            TYPED_INCORRECT,
            4,
            attempted="blx",
            intended_word="blue",
            visible_words=visible_words,
        ),
        make_log_row(
            TYPED_CORRECT,
            6,
            word="blue",
            attempted="blue",
            current_speed=1.2000000000000002,
            visible_words=visible_words,
        ),
        make_log_row(WORD_MISSED, 20, word="bolt"),
        make_log_row(
            GAME_OVER,
            90,
            **reported_totals,
            page_dwell_time_ms=92_000,
            idle_time_ms=84_000,
        ),
    )


def test_recomputed_metrics_match_reported_metrics_for_valid_game(one_game):
    assert collect_rows(games.game_totals(one_game)) == [
        ("s1", 1, 4, 1, 1, 4, 1, 1, True)
    ]
    assert collect_rows(games.game_timing(one_game)) == [
        ("s1", 1, 90_000, 92_000, 90_000, 92_000)
    ]
    assert collect_rows(games.idle_time(one_game)) == [
        ("s1", 1, 84_000, 84_000, 84_000)
    ]
    assert collect_rows(games.verified_leaderboard(one_game)) == [
        ("UNKNOWN", 1, "s1", 1, timestamp_at(90), 4)
    ]
    assert collect_column(screen.visible_words_replay(one_game), "agrees") == [
        True,
        True,
    ]


def test_builds_attempts_in_load_and_migration_formats(one_game):
    columns = ("was_correct", "current_speed", "visible_words", "intended_word")
    assert collect_rows(curation.build_attempts(one_game), *columns) == [
        (False, None, '["bolt","blue"]', "blue"),
        (True, 1.2, '["bolt","blue"]', None),
    ]
    assert collect_rows(curation.build_migrated_attempts(one_game), *columns) == [
        (False, None, "bolt,blue", None),
        (True, 1.2000000000000002, "bolt,blue", None),
    ]


def test_session_builder_row_counts_for_replayed_games(spark):
    expected_counts = {
        "so": (1, 1, 1),
        "s": (0, 0, 1),
        "o": (0, 0, 1),
        "sos": (2, 1, 1),
        "soso": (4, 2, 1),
        "ssoo": (4, 1, 1),
    }
    event_types = {"s": GAME_START, "o": GAME_OVER}
    rows = (
        make_log_row(event_types[code], n, pattern)
        for pattern in expected_counts
        for n, code in enumerate(pattern)
    )
    events = make_event_log_df(spark, *rows)
    builders = (
        curation.build_sessions,
        games.sessions_per_game,
        curation.migrated_sessions,
    )
    ids_per_builder = [
        collect_column(build(events), "session_id") for build in builders
    ]
    assert {
        pattern: tuple(ids.count(pattern) for ids in ids_per_builder)
        for pattern in expected_counts
    } == expected_counts


def test_idle_time_counts_only_gaps_over_five_seconds(spark):
    end_times = {"a": 5, "b": 5.001}
    events = [make_log_row(GAME_START, 0, session_id) for session_id in end_times] + [
        make_log_row(GAME_OVER, end_times[session_id], session_id)
        for session_id in end_times
    ]
    assert sorted(
        collect_rows(
            games.idle_time(make_event_log_df(spark, *events)), "gap_ms", "idle_ms"
        )
    ) == [(5000, 0), (5001, 5001)]


def test_score_overflowing_bigint_is_null_and_not_verified(spark):
    speeds = {"nan": float("nan"), "huge": 1e300, "overflowing": 9e18, "negative": -0.5}
    start_rows = [make_log_row(GAME_START, 0, session_id) for session_id in speeds]
    attempt_rows = [
        make_log_row(TYPED_CORRECT, 1, session_id, word="abc", current_speed=speed)
        for session_id, speed in speeds.items()
    ]
    game_over_rows = [
        make_log_row(GAME_OVER, 3, session_id, final_score=0) for session_id in speeds
    ]
    events = make_event_log_df(
        spark,
        *start_rows,
        *attempt_rows,
        make_log_row(TYPED_CORRECT, 2, "huge", word="a", current_speed=-2e300),
        *game_over_rows,
    )
    scores = dict(collect_rows(games.game_totals(events), "session_id", "score"))
    assert scores == {"nan": 0, "huge": None, "overflowing": None, "negative": -3}
    assert collect_column(games.verified_leaderboard(events), "session_id") == ["nan"]


def test_word_removal_is_fifo_and_ignores_absent_words(spark):
    event_types = [
        GAME_START,
        WORD_MISSED,
        WORD_SPAWN,
        WORD_SPAWN,
        TYPED_CORRECT,
        WORD_MISSED,
        TYPED_CORRECT,
        WORD_SPAWN,
    ]
    events = make_event_log_df(
        spark,
        *(
            make_log_row(event_type, n, word="red")
            for n, event_type in enumerate(event_types)
        ),
    )
    assert sorted(
        collect_rows(
            screen.word_outcomes(events), "event_id", "outcome", "on_screen_ms"
        )
    ) == [
        ("e2", "typed", 2000),
        ("e3", "missed", 2000),
        ("e7", "unresolved", None),
    ]
    screens = screen.visible_words_replay(events)
    assert sorted(collect_rows(screens, "event_id", "visible_words")) == [
        ("e4", '["red","red"]'),
        ("e6", "[]"),
    ]


def test_visible_word_replay_spreads_long_game_across_partitions(spark):
    words = [f"w{i}" for i in range(500)]
    spawns = [
        make_log_row(WORD_SPAWN, 2 * i + 1, word=word) for i, word in enumerate(words)
    ]
    attempts = [
        make_log_row(
            TYPED_INCORRECT, 2 * num_visible, visible_words=words[:num_visible]
        )
        for num_visible in range(1, 501)
    ]
    events = make_event_log_df(spark, make_log_row(GAME_START, 0), *spawns, *attempts)
    screens = screen.visible_words_replay(events, max_sightings=100_000)
    agrees, partition_ids = zip(
        *screens.selectExpr("agrees", "spark_partition_id()").collect()
    )
    assert agrees == (True,) * 500 and len(set(partition_ids)) > 3


def test_closest_match_and_intended_word(spark):
    cases = [
        ("사", ["사과"], ("사과", 1, 0.5), "사과"),
        ("BLx", ["bolt", "blue"], ("blue", 2, 0.5), "blue"),
        ("gx", ["gear", "gizmo"], ("gear", 1, 0.25), "gizmo"),
        ("rx", ["ring", "rust"], ("ring", 1, 0.25), "rust"),
        ("rx", ["red", "rod"], ("rod", 1, 0.33), "rod"),
        ("rex", ["red", "rep"], ("red", 2, 0.67), "rep"),
        ("bolts", ["bolt"], ("bolt", 4, 1.0), "bolt"),
        ("www", ["w" * 40], ("w" * 40, 3, 0.07), "w" * 40),
        ("zz", [None, "", "bolt", "blue"], ("bolt", 0, 0.0), None),
        ("q", [], (None, 0, 0.0), None),
    ]
    mistakes = (
        make_log_row(TYPED_INCORRECT, 0, attempted=text, visible_words=words)
        for text, words, *_ in cases
    )
    events = make_event_log_df(spark, *mistakes)
    closest_matches = grading.closest_match(events).orderBy("event_id")
    assert collect_rows(
        closest_matches, "closest_match", "chars_matched", "match_ratio"
    ) == [case[2] for case in cases]
    assert collect_column(
        grading.intended_word(events).orderBy("event_id"), "intended_word"
    ) == [case[3] for case in cases]


def test_end_reasons(spark):
    cases = {
        (10, None): "missed",
        (9, 89_900): "timeout",
        (9, 89_899): "completed",
        (None, 5): "unknown",
    }
    sessions = make_df(
        spark,
        SESSIONS_SCHEMA,
        [
            {"words_missed": misses, "active_play_time_ms": play_time_ms}
            for misses, play_time_ms in cases
        ],
    )
    assert collect_column(reports.with_end_reason(sessions), "end_reason") == list(
        cases.values()
    )


def test_game_sequence_numbers_events_per_session_and_game(spark):
    event_types = [
        WORD_SPAWN,
        GAME_START,
        GAME_OVER,
        WORD_MISSED,
        GAME_START,
        GAME_START,
        TYPED_CORRECT,
    ]
    duplicate_start = make_log_row(GAME_START, 9, event_id="e1")
    events = make_event_log_df(
        spark,
        *(make_log_row(event_type, n // 2) for n, event_type in enumerate(event_types)),
        duplicate_start,
    )
    assert sorted(
        collect_rows(
            games.game_sequence(events),
            "event_id",
            "game_no",
            "event_no",
            "after_game_over",
        )
    ) == [
        ("e0", 0, 1, False),
        ("e1", 1, 1, False),
        ("e2", 1, 2, False),
        ("e3", 1, 3, True),
        ("e4", 2, 1, False),
        ("e5", 3, 1, False),
        ("e6", 3, 2, False),
    ]


def test_scoreboard_flags_only_tenth_miss_and_resets_per_game(spark):
    event_types = [
        GAME_START,
        *[WORD_MISSED] * 10,
        TYPED_CORRECT,
        WORD_MISSED,
        GAME_START,
        WORD_MISSED,
    ]
    rows = (
        make_log_row(event_type, n, event_id=f"{n:02}", word="사과", current_speed=2.9)
        for n, event_type in enumerate(event_types)
    )
    scoreboard = games.running_scoreboard(make_event_log_df(spark, *rows)).orderBy(
        "event_id"
    )
    assert collect_rows(
        scoreboard, "game_no", "score", "words_typed", "words_missed", "is_tenth_miss"
    ) == [
        *((1, 0, 0, misses, False) for misses in range(10)),
        (1, 0, 0, 10, True),
        (1, 4, 1, 10, False),
        (1, 4, 1, 11, False),
        (2, 0, 0, 0, False),
        (2, 0, 0, 1, False),
    ]


def test_funnel_counts_each_stage_from_start_to_replay(spark):
    event_types = {"s": GAME_START, "t": TYPED_INCORRECT, "o": GAME_OVER}
    rows = (
        make_log_row(event_types[code], n, pattern)
        for pattern in ("s", "so", "st", "sto", "stos")
        for n, code in enumerate(pattern)
    )
    assert collect_rows(games.game_funnel(make_event_log_df(spark, *rows))) == [
        (timestamp_at().date(), 6, 3, 2, 1, 3)
    ]


def test_survival_counts_abandoned_games_and_censors_finished_games(spark):
    events = make_event_log_df(
        spark,
        *(make_log_row(GAME_START, 100, session_id) for session_id in "abcd"),
        make_log_row(TYPED_CORRECT, 104.999999, "b"),
        make_log_row(GAME_OVER, 105, "b"),
        make_log_row(WORD_MISSED, 106, "b"),
        make_log_row(TYPED_INCORRECT, 115, "c"),
        make_log_row(WORD_MISSED, 190, "d"),
        make_log_row(GAME_OVER, 900, "d"),
    )
    assert sorted(collect_rows(games.game_survival(events))) == [
        (0, 4, 0, 1, 1, 0, 0, 0.75),
        (1, 3, 1, 0, 0, 0, 0, 0.75),
        (2, 2, 0, 0, 0, 0, 0, 0.75),
        (3, 2, 0, 1, 0, 1, 0, 0.375),
        *((step, 1, 0, 0, 0, 0, 0, 0.375) for step in range(4, 18)),
        (18, 1, 1, 0, 0, 0, 1, 0.375),
    ]


def test_game_is_not_split_when_duplicate_start_arrives_in_same_load_as_end(spark):
    next_load = {"arrival_ts": timestamp_at(hours=7)}
    events = make_event_log_df(
        spark,
        *(
            make_log_row(GAME_START, 1, session_id, event_id=session_id)
            for session_id in ("whole", "split", "sent again", "again too late")
        ),
        make_log_row(GAME_OVER, 2, "whole"),
        *(
            make_log_row(GAME_OVER, 2, session_id, final_score=7, **next_load)
            for session_id in ("split", "sent again", "again too late")
        ),
        make_log_row(GAME_START, 1, "sent again", event_id="sent again", **next_load),
        make_log_row(
            GAME_START,
            1,
            "again too late",
            event_id="again too late",
            arrival_ts=timestamp_at(days=1),
        ),
    )
    expected = [
        (session_id, 1, timestamp_at(hours=6), timestamp_at(hours=12), 7)
        for session_id in ("again too late", "split")
    ]
    assert sorted(collect_rows(games.find_games_split_across_loads(events))) == expected


def test_grading_ignores_case_but_not_whitespace(spark):
    attempts = [
        (TYPED_CORRECT, "BOLT"),
        (TYPED_CORRECT, "bolt "),
        (TYPED_INCORRECT, "blue"),
        (TYPED_INCORRECT, ""),
    ]
    visible_words = ["Bolt", "bolt", "blue"]
    events = make_event_log_df(
        spark,
        *(
            make_log_row(event_type, 0, attempted=text, visible_words=visible_words)
            for event_type, text in attempts
        ),
    )
    assert sorted(collect_rows(grading.grade_attempts(events))) == [
        ("e0", "BOLT", True, "Bolt", True),
        ("e1", "bolt ", False, None, False),
        ("e2", "blue", True, "blue", False),
    ]
