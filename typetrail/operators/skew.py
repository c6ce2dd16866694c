"""Joins and row expansions that preserve parallelism on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.session import checkpoint, get_checkpoint_dir, shuffle_parallelism

# Maximum repeat count per chunk, and the approximate maximum rows per side in a skew join block.
CHUNK_SIZE = 1_000
MAX_BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its JSON-serialized size."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition text input before parsing if it has fewer partitions than there are cores.

    Text compresses so well that even a small input can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality. ``right`` should have few rows per key.

    There is no broadcast hint: Spark broadcasts ``right`` if it is small enough. Otherwise, adaptive query
    execution splits the skewed partitions of ``left``. That requires both sides to be shuffled for the join
    itself, which the null-safe keys ensure even when ``right`` was just grouped by the same key.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def repeat_rows(df: DataFrame, count_col: str, lot_size: int = CHUNK_SIZE) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks."""
    chunks = _split_into_chunks(df, count_col, lot_size)
    repartitioned = chunks.repartition(
        shuffle_parallelism(df.sparkSession), *chunks.columns
    )
    return _explode_copies(repartitioned, count_col).drop("_lot")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lot_size: int = CHUNK_SIZE
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. The inputs must share only the join keys.

    Both inputs are counted first, so cache them. If a key has more than ``lot_size`` rows on either side,
    each side is salted by hash into blocks of about that size, and every pair of blocks is joined
    independently. Other keys have a single block and are not replicated.
    """
    # Fail fast on a missing checkpoint directory, rather than only once a key becomes skewed.
    get_checkpoint_dir(left.sparkSession)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("is_left") / lot_size).alias("_left_blocks"),
            F.ceil(F.count_if(~F.col("is_left")) / lot_size).alias("_right_blocks"),
        )
        .filter("_left_blocks * _right_blocks > 1")
    )
    if skewed_keys.isEmpty():
        return _repartition_and_join(left, right, keys)
    skewed_keys = checkpoint(skewed_keys)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Duplicate rows would all hash to one block, so count them and split the count into numbered chunks.
        chunks = _split_into_chunks(
            df.groupBy(*df.columns).agg(F.count("*").alias(side)), side, lot_size
        )
        num_blocks, num_other_blocks = (
            F.coalesce(f"{name}_blocks", F.lit(1)) for name in (side, other_side)
        )
        return null_safe_join(chunks, skewed_keys, keys, "left").select(
            *df.columns,
            side,
            F.pmod(F.xxhash64(*chunks.columns), num_blocks).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )

    salt_cols = ("_left_block", "_right_block")
    joined = _repartition_and_join(
        salt_and_replicate(left, "_left", "_right"),
        salt_and_replicate(right, "_right", "_left"),
        [*keys, *salt_cols],
    )
    return _explode_copies(_explode_copies(joined, "_left"), "_right").drop(*salt_cols)


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Use a fixed partition count, because input size is a poor predictor of output size.
    num_partitions = shuffle_parallelism(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), list(keys)
    )


def _split_into_chunks(df: DataFrame, count_col: str, lot_size: int) -> DataFrame:
    chunks = df.withColumn(
        "_lot", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(lot_size)))
    )
    return chunks.withColumn(
        count_col, F.least(F.col(count_col) - F.col("_lot"), F.lit(lot_size))
    )


def _explode_copies(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col))).drop(
        count_col
    )
