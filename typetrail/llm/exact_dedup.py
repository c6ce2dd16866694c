"""Exact duplicates, found with a two-pass Bloom filter and built-in functions only.

Each digest sets a few bits in one 64-bit word of a blocked Bloom filter. The first pass finds the bits that were set
more than once. In the second, a row with any other bit is certainly unique and passes without a shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from typetrail.llm.workspace import stored
from typetrail.operators.skew import null_safe_join

BITS_PER_DIGEST = 3
DIGESTS_PER_WORD = 4


def find_exact_duplicates(docs: DataFrame, max_filter_words: int = 2**22) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without their ASCII white space. Of equal texts the one with the most code
    points stays, then the smallest ``doc_id``, with null last. A null text is empty. Repeated rows each count towards
    their group and get the same answer, no rows give no rows, and other columns are ignored.

    The broadcast filter has ``max_filter_words`` words at most. A filter that is too small for the corpus only sends
    more digests through the shuffle; the result is the same.
    """
    digests = stored(
        docs.select(
            "doc_id",
            F.length(text_or_empty()).alias("length"),
            F.unhex(
                F.sha2(F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, ""), 256)
            ).alias("digest"),
        )
    )
    tested = flag_duplicate_candidates(digests, max_filter_words)
    unique = tested.filter("NOT suspect").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )

    suspects = tested.filter("suspect")
    preference = F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id")
    groups = suspects.groupBy("digest").agg(
        F.min(preference)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    return unique.unionByName(null_safe_join(suspects, groups, ["digest"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def flag_duplicate_candidates(digests: DataFrame, max_filter_words: int) -> DataFrame:
    """Add ``suspect``, which is true for every row whose ``digest`` is repeated, and for a few others."""
    words = digests.count() // DIGESTS_PER_WORD + 1
    word = F.pmod(F.xxhash64("digest"), F.lit(words))
    bits = (
        F.expr(f"shiftleft(1L, int(xxhash64(digest, {number}) & 63))")
        for number in range(BITS_PER_DIGEST)
    )
    mask = reduce(Column.bitwiseOR, bits)

    # A bit that is set twice is seen but cancels out of the parity. If that does not explain all
    # settings of a word, some bit was set more often, and all bits of the word count as repeated.
    seen = F.bit_or(mask)
    settings = F.sum(F.bit_count(mask))
    twice = seen.bitwiseXOR(F.bit_xor(mask))
    repeated = F.when(
        settings == F.bit_count(seen) + F.bit_count(twice), twice
    ).otherwise(seen)
    repeats = (
        digests.groupBy(word.alias("word"))
        .agg(repeated.alias("repeated"))
        .filter("repeated != 0")
        .groupBy((F.col("word") % max_filter_words).alias("word"))
        .agg(F.bit_or("repeated").alias("repeated"))
    )
    looked_up = digests.join(
        F.broadcast(repeats), word % max_filter_words == F.col("word"), "left"
    )
    return looked_up.select(
        *digests.columns,
        mask.bitwiseAND(F.col("repeated")).eqNullSafe(mask).alias("suspect"),
    )
