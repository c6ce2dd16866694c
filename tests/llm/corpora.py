"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Covers null and blank texts; null, negative and duplicate IDs; and characters of every UTF-8 byte length.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "12 + 30 = 42!"),
    (-5, "İ é́ 사과 🌧 x \x00"),
    (-6, "the same row twice over"),
    (-6, "the same row twice over"),
    (-7, "one id"),
    (-7, "two texts"),
    (None, "a row without an id"),
    (None, None),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key bytes text_hash runs start end is_null place copy epochs extra draw size lot weight target digest length "
    "word suspect block rows trained label score matches lang_pred kept_bytes component_id shard col"
).split()


def documents(
    spark: SparkSession, rows: list, num_partitions: int = 3, **extra_columns: str
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, *extra_columns)`` tuples or plain texts, which use their index as ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA | extra_columns, rows).repartition(
        num_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` and a column whose name needs quoting, each with its own name as the value."""
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe da fu gi"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, items: list, num_edits: int, alphabet) -> list:
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_removed] = rng.choices(alphabet, k=num_added)
    return items


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()
