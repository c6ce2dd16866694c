"""Queries that replay the event log to audit browser-reported values and find data missing from the tables."""

from pyspark.sql import DataFrame, SparkSession

from typetrail.operators import games, grading, screen
from typetrail.plans.shared_sql import (
    GAME_OVER_COLUMNS_SQL,
    DEDUPLICATED_EVENTS_CTE,
    GAME_EVENTS_CTE,
    IS_TYPED_EVENT_SQL,
    epoch_millis,
    next_load_time,
)
from typetrail.sources.exports import read_table

GAME_SEQUENCE_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT event_id, session_id, event_type, game_no, event_no, after_game_over FROM sequenced"""


def game_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's events into numbered games."""
    return games.game_sequence(read_table(spark, data_dir, "game_events"))


SESSIONS_PER_GAME_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT session_id, game_no, game_start_timestamp, timestamp AS game_over_timestamp, {GAME_OVER_COLUMNS_SQL}
FROM overs JOIN (SELECT session_id, game_no, timestamp AS game_start_timestamp FROM starts)
    USING (session_id, game_no)"""


def sessions_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table with exactly one row per finished game."""
    return games.sessions_per_game(read_table(spark, data_dir, "game_events"))


SPLIT_GAMES_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT session_id, game_no, {next_load_time("starts.arrival_ts")} AS start_load,
    {next_load_time("overs.arrival_ts")} AS over_load, overs.final_score
FROM starts JOIN overs USING (session_id, game_no)
WHERE NOT EXISTS (
    FROM events AS a JOIN events AS b USING (session_id)
    WHERE a.session_id = starts.session_id AND {next_load_time("a.arrival_ts")} = {next_load_time("b.arrival_ts")}
        AND a.event_id = starts.event_id AND a.event_type = 'game_start'
        AND b.event_id = overs.event_id AND b.event_type = 'game_over')"""


def split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that scheduled loads drop because no batch contains both their start and end events."""
    return games.find_games_split_across_loads(
        read_table(spark, data_dir, "game_events")
    )


GAME_TOTALS_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT totals.*, final_score AS reported_score,
    overs.words_typed AS reported_typed, overs.words_missed AS reported_missed,
    CASE WHEN event_id IS NOT NULL
         THEN (score = final_score AND totals.words_typed = reported_typed AND totals.words_missed = reported_missed)
              IS TRUE END AS agrees
FROM totals LEFT JOIN overs USING (session_id, game_no)"""


def game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each game's score and word counts from events and compare them with browser-reported values."""
    return games.game_totals(read_table(spark, data_dir, "game_events"))


GAME_TIMING_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT session_id, game_no, {epoch_millis("overs.timestamp")} - {epoch_millis("starts.timestamp")} AS active_ms,
    active_ms + starts.page_dwell_time_ms AS dwell_ms,
    overs.active_play_time_ms AS reported_active_ms, overs.page_dwell_time_ms AS reported_dwell_ms
FROM starts JOIN overs USING (session_id, game_no)"""


def game_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the computed and browser-reported play time and page dwell time for each finished game."""
    return games.game_timing(read_table(spark, data_dir, "game_events"))


IDLE_TIME_SQL = f"""
WITH {GAME_EVENTS_CTE},
activity AS (
    SELECT session_id, game_no, max(timestamp) AS active_at FROM played WHERE event_type = 'game_start' OR {IS_TYPED_EVENT_SQL}
    GROUP BY ALL)
SELECT session_id, game_no, {epoch_millis("timestamp")} - {epoch_millis("active_at")} AS gap_ms,
    IF(gap_ms > 5000, gap_ms, 0) AS idle_ms, idle_time_ms AS reported_idle_ms
FROM overs JOIN activity USING (session_id, game_no)"""


def idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each player had been inactive when their game ended."""
    return games.idle_time(read_table(spark, data_dir, "game_events"))


RUNNING_SCOREBOARD_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT event_id, session_id, game_no, CAST(sum(points) OVER game AS BIGINT) AS score,
    count(*) FILTER (event_type = 'word_typed_correct') OVER game AS words_typed,
    count(*) FILTER (event_type = 'word_missed') OVER game AS words_missed,
    event_type = 'word_missed' AND count(*) FILTER (event_type = 'word_missed') OVER game = 10 AS is_tenth_miss
FROM played
WINDOW game AS (PARTITION BY session_id, game_no ORDER BY event_no)"""


def running_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's running score and word counts after every event."""
    return games.running_scoreboard(read_table(spark, data_dir, "game_events"))


VERIFIED_LEADERBOARD_SQL = f"""
WITH {GAME_EVENTS_CTE}
SELECT coalesce(country, 'UNKNOWN') AS country,
    CAST(row_number() OVER (PARTITION BY coalesce(country, 'UNKNOWN')
                            ORDER BY score DESC, timestamp, session_id, game_no)
         AS INTEGER) AS rank,
    session_id, game_no, timestamp AS game_over_timestamp, score
FROM totals JOIN overs USING (session_id, game_no)
WHERE score = final_score
QUALIFY rank <= 10"""


def verified_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten games among those whose reported and recomputed scores match."""
    return games.verified_leaderboard(read_table(spark, data_dir, "game_events"))


GAME_FUNNEL_SQL = f"""
WITH {GAME_EVENTS_CTE},
games AS (
    SELECT CAST(min(timestamp) AS DATE) AS day, bool_or({IS_TYPED_EVENT_SQL}) AS has_attempt,
        bool_or(event_type = 'game_over') AS has_end,
        game_no < max(game_no) OVER (PARTITION BY session_id) AS has_replay
    FROM played
    GROUP BY session_id, game_no)
SELECT day, count(*) AS started, count(*) FILTER (has_attempt) AS attempted,
    count(*) FILTER (has_attempt AND has_end) AS finished,
    count(*) FILTER (has_attempt AND has_end AND has_replay) AS replayed, count(*) FILTER (NOT has_end) AS abandoned
FROM games
GROUP BY day"""


def game_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per day at each funnel stage: started, attempted, finished and replayed."""
    return games.game_funnel(read_table(spark, data_dir, "game_events"))


GAME_SURVIVAL_SQL = f"""
WITH {GAME_EVENTS_CTE},
stepped AS (
    SELECT session_id, game_no, event_type,
        least((epoch_us(timestamp) - min(epoch_us(timestamp)) OVER (PARTITION BY session_id, game_no)) // 5000000, 18)
            AS own_step
    FROM played),
ends AS (
    SELECT max(own_step) AS last_step, bool_or(event_type = 'game_over') AS is_over FROM stepped
    GROUP BY session_id, game_no),
steps AS (
    SELECT step, count(*) AS games, count(*) FILTER (step = last_step AND is_over) AS finished,
        count(*) FILTER (step = last_step AND NOT is_over) AS abandoned,
        (SELECT count(*) FROM stepped WHERE own_step = step AND event_type = 'word_typed_correct') AS typed,
        (SELECT count(*) FROM stepped WHERE own_step = step AND event_type = 'word_typed_incorrect') AS mistakes,
        (SELECT count(*) FROM stepped WHERE own_step = step AND event_type = 'word_missed') AS missed
    FROM (SELECT *, CAST(unnest(range(last_step + 1)) AS INTEGER) AS step FROM ends)
    GROUP BY step)
SELECT *, product(1 - abandoned / games) OVER (ORDER BY step) AS stay_rate FROM steps"""


def game_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve in five-second buckets, showing when players start missing words and quit."""
    return games.game_survival(read_table(spark, data_dir, "game_events"))


# Replay each game one event at a time. ``screen`` holds the spawned words visible before the event.
_REPLAY = f"""{GAME_EVENTS_CTE},
steps AS MATERIALIZED (
    SELECT session_id, game_no, event_no, event_id, event_type, timestamp, word, visible_words FROM played),
screens AS (
    SELECT session_id, game_no, event_no, CAST([] AS STRUCT(id VARCHAR, text VARCHAR)[]) AS screen
    FROM steps
    WHERE event_no = 1
    UNION ALL
    SELECT session_id, game_no, event_no + 1,
        CASE WHEN word IS NULL THEN screen
             WHEN event_type = 'word_spawn' THEN list_append(screen, {{'id': event_id, 'text': word}})
             WHEN event_type IN ('word_typed_correct', 'word_missed')
             THEN [spawn FOR spawn IN screen IF spawn.id IS DISTINCT FROM [s.id FOR s IN screen IF s.text = word][1]]
             ELSE screen END
    FROM screens JOIN steps USING (session_id, game_no, event_no)),
replay AS (SELECT * FROM steps JOIN screens USING (session_id, game_no, event_no))"""

VISIBLE_WORDS_REPLAY_SQL = f"""
WITH RECURSIVE {_REPLAY}
SELECT event_id, session_id, game_no, CAST(to_json(words) AS VARCHAR) AS visible_words,
    CAST(len(words) AS INTEGER) AS visible_words_count,
    IF(attempts.visible_words IS NULL, NULL, words IS NOT DISTINCT FROM attempts.visible_words) AS agrees
FROM (SELECT *, [spawn.text FOR spawn IN screen] AS words FROM replay WHERE {IS_TYPED_EVENT_SQL}) AS attempts"""


def visible_words_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the words visible at each attempt from spawn and removal events."""
    return screen.visible_words_replay(read_table(spark, data_dir, "game_events"))


WORD_OUTCOMES_SQL = f"""
WITH RECURSIVE {_REPLAY},
removals AS (
    SELECT [spawn.id FOR spawn IN screen IF spawn.text = word][1] AS event_id, timestamp AS removed_at,
        IF(event_type = 'word_missed', 'missed', 'typed') AS fate
    FROM replay
    WHERE event_type IN ('word_typed_correct', 'word_missed'))
SELECT event_id, session_id, game_no, word, coalesce(fate, 'unresolved') AS outcome,
    {epoch_millis("removed_at")} - {epoch_millis("timestamp")} AS on_screen_ms
FROM steps LEFT JOIN removals USING (event_id)
WHERE event_type = 'word_spawn' AND word IS NOT NULL"""


def word_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each spawned word: typed, missed or unresolved (still on screen)."""
    return screen.word_outcomes(read_table(spark, data_dir, "game_events"))


_COMPARED = f"""{DEDUPLICATED_EVENTS_CTE},
compared AS (
    SELECT *, lower(coalesce(attempted, '')) AS typed,
        [{{'word': w,
           'chars': len([n FOR n IN range(1, least(length(w), length(typed)) + 1) IF lower(w)[:n] = typed[:n]])}}
         FOR w IN coalesce(visible_words, available_words, []) IF w != ''] AS candidates
    FROM kept
    WHERE {IS_TYPED_EVENT_SQL})"""

GRADE_ATTEMPTS_SQL = f"""
WITH {_COMPARED}
SELECT event_id, attempted, matched_word IS NOT NULL AS is_correct, matched_word,
    is_correct = (event_type = 'word_typed_correct') AS agrees
FROM (SELECT *, [c.word FOR c IN candidates IF lower(c.word) = typed][1] AS matched_word FROM compared)
WHERE attempted != ''"""


def grade_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrade each submitted attempt and check whether the logged result matches."""
    return grading.grade_attempts(read_table(spark, data_dir, "game_events"))


CLOSEST_MATCH_SQL = f"""
WITH {_COMPARED},
rated AS (
    SELECT event_id, closest_match,
        [{{'word': c.word, 'chars': c.chars, 'exact': c.chars / length(c.word),
           'ratio': CAST(round(CAST(printf('%.30f', c.chars / length(c.word)) AS DECIMAL(38, 30)), 2) AS DOUBLE)}}
         FOR c IN candidates] AS words
    FROM compared
    WHERE event_type = 'word_typed_incorrect'),
chosen AS (
    SELECT *, CASE WHEN words != [] THEN list_reduce(words, lambda best, w:
        IF(w.chars > best.chars OR (w.chars = best.chars AND w.exact > best.ratio), w, best)) END AS winner
    FROM rated)
SELECT event_id, winner.word AS closest_match, CAST(coalesce(winner.chars, 0) AS INTEGER) AS chars_matched,
    coalesce(winner.ratio, 0) AS match_ratio, chosen.closest_match AS reported_match
FROM chosen"""


def closest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest visible word and its match ratio for each incorrect attempt."""
    return grading.closest_match(read_table(spark, data_dir, "game_events"))


INTENDED_WORD_SQL = f"""
WITH {_COMPARED}
SELECT event_id, [c.word FOR c IN candidates IF c.chars = longest AND longest > 0][-1] AS intended_word,
    CAST(longest AS INTEGER) AS prefix_length,
    typed != '' AND [c FOR c IN candidates IF starts_with(lower(c.word), typed)] != [] AS is_prefix,
    mistakes.intended_word AS reported_word
FROM (SELECT *, coalesce(list_max([c.chars FOR c IN candidates]), 0) AS longest FROM compared) AS mistakes
WHERE event_type = 'word_typed_incorrect'"""


def intended_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the intended word for each incorrect attempt."""
    return grading.intended_word(read_table(spark, data_dir, "game_events"))
