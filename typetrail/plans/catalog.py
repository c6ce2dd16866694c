"""Queries over word packs and the word catalog."""

from pyspark.sql import DataFrame, SparkSession

from typetrail.operators import catalog, confusion
from typetrail.plans.shared_sql import DEDUPLICATED_EVENTS_CTE
from typetrail.sources.exports import read_tables, read_texts

_LITERALS = r"""
scripts AS (
    SELECT *, regexp_replace(regexp_replace(source_text, '/\*.*?\*/', '', 'gs'), '//[^\n]*', '', 'g') AS code,
        regexp_extract_all(code, '["'']([^"'']+)["'']', 1) AS found
    FROM word_sources),
padded AS (SELECT source_id, lang, generate_subscripts(found, 1) AS place, unnest(found) AS literal FROM scripts),
literals AS (
    SELECT *, regexp_replace(literal, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS word
    FROM padded WHERE word != '')"""

WORD_LIST_EXTRACT_SQL = f"""
WITH {_LITERALS}
SELECT source_id, word, lang,
    CAST(row_number() OVER (PARTITION BY source_id ORDER BY min(place)) AS INTEGER) AS position,
    count(*) AS occurrences
FROM literals
GROUP BY source_id, word, lang"""


def word_list_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each script's words in order, dropping comments, blanks and duplicates."""
    return catalog.build_word_lists(read_texts(spark, data_dir, "word_sources"))


CATALOG_BUILD_SQL = f"""
WITH {_LITERALS}
SELECT DISTINCT sha1(lang || ':' || word) AS id, lang, word, CAST(length(word) AS INTEGER) AS length FROM literals"""


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catalog entries from the word packs alone, for review before seeding."""
    return catalog.build_catalog_entries(read_texts(spark, data_dir, "word_sources"))


ATTEMPTS_WITH_CATALOG_SQL = """
SELECT attempt_id, session_id, attempted_word, intended_word, match_ratio, id AS word_id, lang, length
FROM word_attempts JOIN word_catalog ON word = intended_word"""


def attempts_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join attempts to the catalog to add the intended word's language and length."""
    return catalog.attempts_with_catalog(
        *read_tables(spark, data_dir, "word_attempts", "word_catalog")
    )


CATALOG_GAPS_SQL = f"""
WITH {DEDUPLICATED_EVENTS_CTE}, spawns AS (SELECT * FROM kept WHERE event_type = 'word_spawn' AND word IS NOT NULL)
SELECT word, 'not_in_catalog' AS status, count(*) AS spawns, count(DISTINCT session_id) AS sessions
FROM spawns ANTI JOIN word_catalog USING (word)
GROUP BY word
UNION
SELECT word, 'never_played', 0, 0 FROM word_catalog ANTI JOIN spawns USING (word)"""


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played words missing from the catalog, and catalog words that were never played."""
    return catalog.find_catalog_gaps(
        *read_tables(spark, data_dir, "game_events", "word_catalog")
    )


WORD_CONFUSION_GROUPS_SQL = """
WITH RECURSIVE
mixups AS (
    SELECT attempted_word AS word, intended_word AS partner
    FROM word_attempts
    WHERE NOT was_correct AND attempted_word != intended_word
        AND attempted_word IN (SELECT word FROM word_catalog) AND intended_word IN (SELECT word FROM word_catalog)),
links AS (SELECT word, partner FROM mixups UNION SELECT partner, word FROM mixups),
reached AS (
    SELECT word, partner FROM links
    UNION
    SELECT reached.word, links.partner FROM reached JOIN links ON reached.partner = links.word)
SELECT word, min(partner) AS group_word, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.word = reached.word) AS partners
FROM reached
GROUP BY word"""


def word_confusion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of catalog words that players type in place of one another."""
    return confusion.find_confusion_groups(
        *read_tables(spark, data_dir, "word_attempts", "word_catalog")
    )
