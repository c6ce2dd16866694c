"""Build the word catalog from word packs and reconcile it with gameplay data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typetrail.functions.events import is_event_type
from typetrail.functions.text import extract_quoted_literals, strip_whitespace
from typetrail.operators.dedup import first_arrivals
from typetrail.schemas import WORD_SPAWN


def extract_word_literals(packs: DataFrame) -> DataFrame:
    """Extract all non-blank literals from the scripts as ``(source_id, lang, place, word)``, keeping duplicates."""
    literals = packs.select(
        "source_id",
        "lang",
        F.posexplode(extract_quoted_literals("source_text")).alias("place", "word"),
    )
    return literals.withColumn("word", strip_whitespace("word")).filter(
        F.col("word") != ""
    )


def build_word_lists(packs: DataFrame) -> DataFrame:
    """Return each script's distinct words, numbered in order of first occurrence."""
    words = (
        extract_word_literals(packs)
        .groupBy("source_id", "word", "lang")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("occurrences"))
    )
    # Each window partition is bounded: it holds the words of one script, which came from a single input row.
    position = F.row_number().over(
        Window.partitionBy("source_id").orderBy("first_place")
    )
    return words.select(
        "source_id", "word", "lang", position.alias("position"), "occurrences"
    )


def build_catalog_entries(packs: DataFrame) -> DataFrame:
    """Build one catalog row per language and word. The id is a hash of both, so it is stable across runs."""
    words = extract_word_literals(packs).select("lang", "word").distinct()
    word_id = F.sha1(F.concat_ws(":", "lang", "word"))
    return words.select(
        word_id.alias("id"), "lang", "word", F.length("word").alias("length")
    )


def attempts_with_catalog(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each attempt to every catalog row that matches its intended word.

    Spark broadcasts the catalog if it is small enough, and otherwise splits the partitions with skewed join keys.
    """
    return attempts.join(catalog, F.col("intended_word") == F.col("word")).select(
        "attempt_id",
        "session_id",
        "attempted_word",
        "intended_word",
        "match_ratio",
        F.col("id").alias("word_id"),
        "lang",
        "length",
    )


def find_catalog_gaps(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find spawned words missing from the catalog ('not_in_catalog') and unspawned catalog words ('never_played')."""
    spawn_counts = (
        first_arrivals(
            events, "session_id", "metadata.word", where=is_event_type(WORD_SPAWN)
        )
        .filter(F.isnotnull("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("spawns"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    catalog_words = catalog.select("word", F.lit(True).alias("listed")).distinct()
    status = F.when(F.isnull("listed"), "not_in_catalog").when(
        F.isnull("spawns"), "never_played"
    )
    gaps = spawn_counts.join(catalog_words, "word", "full").select(
        "word", status.alias("status"), "spawns", "sessions"
    )
    return gaps.filter(F.isnotnull("status")).fillna(0)
