"""Pack a corpus into blocks of hashed words and compute exact corpus-wide counts for each block's n-grams.

The counts grow with the corpus, so they cannot be collected or broadcast, and a join with one row per word would be
many times the size of the text. Instead, each block's distinct n-grams are packed and partitioned by hash range, and
the totals are returned to the block in the same order. A block sends each n-gram once, regardless of its frequency.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.llm.arrays import (
    to_byte_array,
    lengths_to_offsets,
    hash_words,
    find_run_offsets,
    split_words,
    segment_sums,
    slice_texts_by_bytes,
)
from typetrail.session import shuffle_parallelism
from typetrail.shipping import distribute_package

BLOCK_BYTES = 4 * 2**20
WORDS_PER_RANGE = 2**21


@dataclass(frozen=True)
class WordBlock:
    """A block of documents: their non-text columns, 64-bit word hashes and per-document offsets."""

    rows: pa.StructArray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> "WordBlock":
        """Deserialize one row produced by ``build_word_blocks``."""
        vocabulary = np.frombuffer(table["vocabulary"][row].as_py(), np.uint64)
        word_indices, lengths = (
            _decompress(table[name][row].as_py()) for name in ("places", "lengths")
        )
        return cls(
            table["rows"][row].values,
            vocabulary[word_indices],
            lengths_to_offsets(lengths),
        )


def build_word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split each ``text`` into ASCII-lowercased words and pack whole documents into blocks with unique ids.

    Block ids are non-deterministic, so materialize the result before using it more than once.
    """
    distribute_package(docs.sparkSession)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"], block_bytes)
        ):
            vocabulary, word_indices, offsets = split_words(
                pc.ascii_lower(block["text"])
            )
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays([0, len(block)], block["row"]),
                    "n_words": [len(word_indices)],
                    "vocabulary": [hash_words(vocabulary).tobytes()],
                    "places": [_compress(word_indices)],
                    "lengths": [_compress(np.diff(offsets))],
                }
            )

    texts = docs.select(F.struct(*docs.drop("text").columns).alias("row"), "text")
    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"rows array<{row_type}>, n_words bigint, vocabulary binary, places binary, lengths binary"
    return texts.mapInArrow(pack_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def count_across_blocks(
    blocks: DataFrame, count_block: Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Sum counts across blocks. ``count_block`` must return distinct 64-bit hashes, ascending, and their counts.

    Pass the result to ``map_with_counts``. Its ``n_counted`` column sums to the number of hashes with a positive
    total, and ``n_occurrences`` sums to the grand total of all counts.
    """
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_ranges = max(
        n_words // WORDS_PER_RANGE + 1,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    range_width = np.uint64((2**64 - 1) // n_ranges)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"]):
                keys, counts = count_block(WordBlock.read(batch, row))
                range_ids, relative_keys = np.divmod(keys, range_width)
                offsets = find_run_offsets(range_ids)
                deltas = np.diff(relative_keys, prepend=np.uint64(0))
                deltas[offsets[:-1]] = relative_keys[offsets[:-1]]
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(offsets) - 1),
                        "range": range_ids[offsets[:-1]].astype(np.int32),
                        "n_keys": np.diff(offsets),
                        "gaps": _pack(deltas, offsets),
                        "counts": _pack(counts, offsets),
                    }
                )

    def merge_counts(partials: pa.Table) -> pa.Table:
        n_keys = partials["n_keys"].to_numpy()
        deltas, counts = (
            _unpack(partials[name], n_keys) for name in ("gaps", "counts")
        )
        offsets = lengths_to_offsets(n_keys)
        prefix_sums = np.cumsum(deltas)
        unique_keys, key_indices = np.unique(
            prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], n_keys),
            return_inverse=True,
        )
        totals = np.zeros(len(unique_keys), np.int64)
        np.add.at(totals, key_indices, counts)
        return pa.table(
            {
                **{name: partials[name] for name in ("block", "range", "n_keys")},
                "totals": _pack(totals[key_indices], offsets),
                "n_counted": np.count_nonzero(totals) * (np.arange(len(n_keys)) == 0),
                "n_occurrences": segment_sums(counts, offsets, np.int64),
            }
        )

    partials = blocks.mapInArrow(
        emit_partial_counts,
        "block bigint, range int, n_keys bigint, gaps binary, counts binary",
    )
    schema = "block bigint, range int, n_keys bigint, totals binary, n_counted bigint, n_occurrences bigint"
    return (
        partials.repartitionById(_num_partitions(blocks, n_ranges), "range")
        .groupBy("range")
        .applyInArrow(merge_counts, schema)
    )


def map_with_counts(
    blocks: DataFrame,
    counts: Sequence[DataFrame],
    func: Callable[[WordBlock, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and the totals of its hashes from each ``count_across_blocks`` result."""
    count_indices = range(len(counts))

    def apply_to_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        parts = (
            totals.filter(pc.equal(totals["number"], i)).sort_by("range")
            for i in count_indices
        )
        return func(
            WordBlock.read(block),
            [_unpack(part["totals"], part["n_keys"].to_numpy()) for part in parts],
        )

    totals = reduce(
        DataFrame.union,
        (counts[i].withColumn("number", F.lit(i)) for i in count_indices),
    )
    n_partitions = _num_partitions(blocks, blocks.count())
    left, right = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, totals)
    )
    return left.cogroup(right).applyInArrow(apply_to_block, schema)


def _num_partitions(blocks: DataFrame, n_groups: int) -> int:
    """Choose a partition count. Groups are few and large, so avoiding skew takes more partitions than a row shuffle."""
    return min(max(n_groups, 1), 4 * shuffle_parallelism(blocks.sparkSession))


def _compress(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, first grouping their bytes by significance since the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(content: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(content), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<i4")
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of 64-bit integers into one binary value, dropping high bytes that are zero throughout it."""
    max_values = np.maximum.reduceat(values.view(np.uint64), offsets[:-1])
    byte_mask = max_values[:, None] >> np.arange(0, 64, 8, dtype=np.uint64) > 0
    content = values.view(np.uint8)[
        np.repeat(byte_mask, np.diff(offsets), axis=0).ravel()
    ]
    byte_offsets = lengths_to_offsets(byte_mask.sum(axis=1) * np.diff(offsets)).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(max_values),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(content)],
    )


def _unpack(packed: pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    content, byte_offsets = to_byte_array(packed.combine_chunks())
    byte_mask = np.arange(8) < (np.diff(byte_offsets) // lengths)[:, None]
    values = np.zeros(lengths.sum(), np.int64)
    values.view(np.uint8)[np.repeat(byte_mask, lengths, axis=0).ravel()] = content
    return values
