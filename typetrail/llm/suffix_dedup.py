"""Exact deduplication of long substrings across a corpus, using sparse suffix arrays.

A full suffix array would be many times the size of the corpus. Instead, each window of ``min_length`` bytes is assigned
an anchor (a minimizer): the position of its short substring with the smallest hash. Identical windows have the same
anchor at the same offset, so only suffixes at duplicate anchors are sorted, in one bucket per anchor. They are sorted
twice, by the bytes after the anchor and by the bytes before it. A window is a duplicate if and only if another suffix
shares a long enough common prefix with it in both arrays.

A *piece* is the text covered by consecutive windows that share an anchor. ``lead`` is the anchor's offset in the piece.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from typetrail.llm.arrays import (
    to_byte_array,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    slice_texts_by_bytes,
    hash_windows,
)
from typetrail.llm.corpus import text_or_empty
from typetrail.llm.suffix_sort import Suffixes
from typetrail.llm.workspace import Store, stored, choose_group_size, workspace
from typetrail.operators.skew import null_safe_join
from typetrail.shipping import distribute_package

BUCKET_SIZE = 1024
# Oversized buckets are split into this many ranges of anchor offsets.
_REFINEMENT = 12
_PIECES_AT_ONCE = 2**12
_WINDOWS_AT_ONCE = 2**16
# Composite row key: the document id and a hash of the text.
_ROW = ["doc_id", "text_hash"]
# Each record is either a duplicate span (``end`` is set) or a piece that still needs to be sorted.
_FINDINGS = pa.schema(
    dict.fromkeys([*_ROW, "start", "end", "key", "parts", "lead"], "int64")
    | {"piece": "binary"}
)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere in the corpus.

    Adds or replaces ``removed_spans`` (the maximal ``(start, end)`` ranges of removed UTF-8 bytes) and ``kept_bytes``.
    All occurrences are removed, including overlapping ones and those within a single text. Matches never cross document
    boundaries, but may split a multi-byte character. A null text is treated as empty, and texts shorter than
    ``min_length`` are unchanged. Identical rows count as duplicates of each other, rows with a null id are processed
    normally, and empty input gives an empty result.
    """
    if min_length < 1 or bucket_size < 2:
        raise ValueError("min_length must be positive and bucket_size at least 2")
    distribute_package(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().cast("binary").alias("bytes"),
        F.isnull("text").alias("is_null"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    with workspace(docs.sparkSession) as store:
        spans = _find_duplicate_spans(
            texts.select(*_ROW, "bytes"), min_length, bucket_size, store
        )
        spans_per_text = _collect_distinct_per_text(spans, "spans", "start", "end")
        starts = F.sort_array("spans.start")
        ends = F.sort_array("spans.end")
        merged_spans = stored(
            spans_per_text.select(*_ROW, _merge_spans(starts, ends).alias("runs"))
        )

    deduplicated_bytes = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.isnotnull("runs"), F.col("bytes")), "runs"
    )
    result = null_safe_join(texts, merged_spans, _ROW, "left").select(
        F.col("row")
        .withField("text", F.when(~F.col("is_null"), F.col("bytes").cast("string")))
        .withField("removed_spans", F.coalesce("runs", F.array()))
        .withField("kept_bytes", F.coalesce(deduplicated_bytes, "bytes"))
        .alias("row")
    )
    return result.select("row.*")


def _collect_distinct_per_text(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Collect the distinct values of ``fields`` per text, so duplicate rows do not grow the array."""
    return rows.groupBy(*_ROW).agg(F.collect_set(F.struct(*fields)).alias(name))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. With both arrays sorted, a start past the previous end marks a gap."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(contents: pa.Array, runs: pa.Array) -> pa.Array:
    def strip_spans(content: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), None]
        return b"".join(content[start:end] for start, end in zip(starts, ends))

    rows = zip(contents.to_pylist(), runs.to_pylist())
    return pa.array(
        (spans and strip_spans(content, spans) for content, spans in rows), pa.binary()
    )


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, bucket_size: int, store: Store
) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows."""
    schema = "doc_id bigint, text_hash bigint, key bigint, pieces bigint"
    anchors = store(texts.mapInArrow(partial(_list_anchors, min_length), schema))
    buckets = _plan_bucket_partitions(anchors, F.sum("pieces"), bucket_size, store)
    buckets_per_text = _collect_distinct_per_text(
        null_safe_join(anchors, buckets, ["key"]), "buckets", "key", "parts"
    )
    pieces = null_safe_join(texts, buckets_per_text, _ROW).mapInArrow(
        partial(_cut_pieces, min_length), from_arrow_schema(_FINDINGS)
    )

    span_dfs = []
    range_width = min_length - _anchor_length(min_length) + 1
    while True:
        range_width = -(-range_width // _REFINEMENT)
        salt = F.pmod(F.xxhash64(*_ROW, "start"), F.coalesce("parts", F.lit(2**31)))
        partitioned_pieces = (
            pieces.withColumn("part", salt)
            .repartition("key", "part")
            .sortWithinPartitions("key", "part")
        )
        sort_buckets = partial(_sort_buckets, min_length, range_width)
        findings = store(
            partitioned_pieces.mapInArrow(sort_buckets, from_arrow_schema(_FINDINGS))
        )
        span_dfs.append(findings.where("end IS NOT NULL").select(*_ROW, "start", "end"))
        subpieces = findings.where("key IS NOT NULL").drop("parts")
        if subpieces.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        pieces = null_safe_join(
            subpieces,
            _plan_bucket_partitions(subpieces, F.count("*"), bucket_size, store),
            ["key"],
        )


def _plan_bucket_partitions(
    rows: DataFrame, piece_count: Column, bucket_size: int, store: Store
) -> DataFrame:
    """Return the keys shared by multiple pieces and the number of partitions to sort each key's bucket in."""
    duplicate_keys = store(
        rows.groupBy("key").agg(piece_count.alias("pieces")).where("pieces > 1")
    )
    partition_size = choose_group_size(
        rows.sparkSession,
        duplicate_keys.agg(F.sum("pieces")).first()[0] or 0,
        bucket_size,
    )
    return duplicate_keys.select(
        "key", F.ceil(F.col("pieces") / partition_size).alias("parts")
    )


def _anchor_length(min_length: int) -> int:
    return -(-min_length // 3)


def _find_pieces(
    min_length: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pieces' row indices, starts, lengths, leads and anchor hashes, one chunk of texts at a time."""
    for row_slice in slice_texts_by_bytes(batch["bytes"], 2**20):
        data, text_offsets = to_byte_array(batch["bytes"][row_slice])
        hashes = hash_windows(data, _anchor_length(min_length))
        anchors = _sliding_window_argmin(
            hashes, min_length - _anchor_length(min_length) + 1, len(data)
        )
        # Mask each text's trailing windows, which would cross into the next text.
        tail_lengths = np.minimum(np.diff(text_offsets), min_length - 1)
        anchors[concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = -1
        run_offsets = find_run_offsets(anchors)
        is_valid = anchors[run_offsets[:-1]] >= 0
        starts = run_offsets[:-1][is_valid]
        lengths = np.diff(run_offsets)[is_valid] + min_length - 1
        rows = np.searchsorted(text_offsets, starts, "right") - 1
        keys = hashes[anchors[starts]].view(np.int64)
        yield row_slice.start + rows, starts - text_offsets[rows], lengths, anchors[
            starts
        ] - starts, keys


def _sliding_window_argmin(hashes: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return each window's leftmost argmin, comparing the upper 32 bits of the hashes. Padded with -1 to ``size``."""
    positions = np.full(size, -1)
    for start in range(0, len(hashes) - width + 1, _WINDOWS_AT_ONCE):
        minima = hashes[start : start + _WINDOWS_AT_ONCE + width - 1].view(
            np.int64
        ) & -(2**32)
        current_width = 1
        minima |= np.arange(start, start + len(minima))
        while step := min(current_width, width - current_width):
            minima = np.minimum(minima[:-step], minima[step:])
            current_width = current_width + step
        positions[start : start + len(minima)] = minima & (2**32 - 1)
    return positions


def _list_anchors(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, *_, keys in _find_pieces(min_length, batch):
            keys = keys[np.lexsort([keys, rows])]
            run_offsets = find_run_offsets(rows, keys)
            anchors = (
                batch.select(_ROW)
                .take(rows[run_offsets[:-1]])
                .append_column("key", pa.array(keys[run_offsets[:-1]]))
            )
            yield anchors.append_column("pieces", pa.array(np.diff(run_offsets)))


def _cut_pieces(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["buckets"].flatten().sort(by="key")
        bucket_keys, partition_counts = (
            buckets.field(name).to_numpy() for name in ("key", "parts")
        )
        data, text_offsets = to_byte_array(batch["bytes"])
        for rows, starts, lengths, leads, keys in _find_pieces(min_length, batch):
            bucket_indices = np.minimum(
                np.searchsorted(bucket_keys, keys), len(bucket_keys) - 1
            )
            matched_indices = np.flatnonzero(bucket_keys[bucket_indices] == keys)
            for chunk in np.array_split(
                matched_indices, len(matched_indices) // _PIECES_AT_ONCE + 1
            ):
                buffer_starts = text_offsets[rows[chunk]] + starts[chunk]
                piece_bytes = [
                    data[a:b].tobytes()
                    for a, b in zip(
                        buffer_starts.tolist(),
                        (buffer_starts + lengths[chunk]).tolist(),
                    )
                ]
                columns = {
                    "start": starts[chunk],
                    "key": keys[chunk],
                    "lead": leads[chunk],
                    "piece": piece_bytes,
                }
                pieces = _build_findings_batch(
                    batch.select(_ROW).take(rows[chunk]),
                    **columns,
                    parts=partition_counts[bucket_indices[chunk]],
                )
                yield from _deduplicate_pieces(
                    pieces, rows[chunk], starts[chunk] + lengths[chunk]
                )


def _deduplicate_pieces(
    pieces: pa.RecordBatch, rows: np.ndarray, ends: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit identical pieces as spans before the shuffle, since they match in full, and keep one of each for sorting."""
    codes = pieces["piece"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    yield pieces.take(first_indices)
    duplicate_indices = np.flatnonzero(counts[codes] > 1)
    starts = pieces["start"].to_numpy()[duplicate_indices]
    ends = ends[duplicate_indices]
    run_offsets = find_run_offsets(
        rows[duplicate_indices], np.cumsum(starts > np.roll(ends, 1))
    )
    yield _build_findings_batch(
        pieces.take(duplicate_indices[run_offsets[:-1]]),
        start=starts[run_offsets[:-1]],
        end=ends[run_offsets[1:] - 1],
    )


def _build_findings_batch(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    columns |= {name: rows[name] for name in _ROW}
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(rows), field.type))
            for field in _FINDINGS
        ],
        _FINDINGS,
    )


def _sort_buckets(
    min_length: int, offsets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within each bucket partition.

    This misses matches across partitions, so split buckets also yield subdivided pieces for the next iteration.
    """
    for pieces, partition_offsets in _rebatch_by_partition(batches):
        if partition_offsets is None:
            yield pieces.select(_FINDINGS.names)
            continue
        yield _find_piece_spans(min_length, pieces, partition_offsets)
        pieces_to_split = pieces.filter(pieces["parts"].to_numpy() > 1)
        yield pa.RecordBatch.from_pylist(
            list(_subdivide_pieces(min_length, offsets, pieces_to_split)), _FINDINGS
        )


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray | None]]:
    """Rebatch sorted input so no bucket partition is split across batches. Spans come first, with ``None`` offsets."""
    carryover = []
    for batch in batches:
        n_spans = batch["key"].null_count
        yield batch[:n_spans], None
        if n_spans == len(batch):
            continue
        batch = pa.concat_batches([*carryover, batch[n_spans:]])
        partition_offsets = find_run_offsets(
            batch["key"].to_numpy(), batch["part"].to_numpy()
        )[:-1]
        for partition_slice in slice_by_size(
            np.diff(partition_offsets), _PIECES_AT_ONCE
        ):
            chunk_offsets = partition_offsets[
                partition_slice.start : partition_slice.stop + 1
            ]
            yield batch[
                chunk_offsets[0] : chunk_offsets[-1]
            ], chunk_offsets - chunk_offsets[0]
        carryover = [batch[partition_offsets[-1] :]]
    yield from (
        (last_batch, np.array([0, len(last_batch)])) for last_batch in carryover
    )


def _find_piece_spans(
    min_length: int, pieces: pa.RecordBatch, partition_offsets: np.ndarray
) -> pa.RecordBatch:
    """Return one span per piece with duplicate windows. They all contain the anchor, so their union is contiguous."""
    data, piece_offsets = to_byte_array(pieces["piece"])
    leads = pieces["lead"].to_numpy()
    anchors = piece_offsets[:-1] + leads
    forward_order, forward_lcp = Suffixes(
        data, anchors, piece_offsets[1:] - anchors
    ).sort(partition_offsets)
    backward_order, backward_lcp = Suffixes(
        data[::-1], len(data) - anchors, leads
    ).sort(partition_offsets)
    backward_ranks = np.argsort(backward_order)[forward_order]

    min_offsets = np.full(len(pieces), min_length)
    max_offsets = np.full(len(pieces), -1)
    for offset in range(max(min_length - forward_lcp.max(), 0), backward_lcp.max() + 1):
        # Windows starting this many bytes before the anchor are identical if they share a run in both suffix arrays.
        backward_run_ids = np.cumsum(backward_lcp < offset)[backward_ranks]
        window_keys = (
            np.cumsum(forward_lcp < min_length - offset) << 32 | backward_run_ids
        )
        order = np.argsort(window_keys, kind="stable")
        match_positions = np.flatnonzero(np.diff(window_keys[order]) == 0)
        duplicates = forward_order[
            order[np.concatenate([match_positions, match_positions + 1])]
        ]
        min_offsets[duplicates], max_offsets[duplicates] = (
            np.minimum(min_offsets[duplicates], offset),
            offset,
        )

    anchors = pieces["start"].to_numpy() + leads
    return _build_findings_batch(
        pieces, start=anchors - max_offsets, end=anchors - min_offsets + min_length
    ).filter(max_offsets >= 0)


def _subdivide_pieces(
    min_length: int, offsets: int, pieces: pa.RecordBatch
) -> Iterator[dict]:
    """Split pieces into anchor offset ranges of width ``offsets``, keyed by the text all windows in a range share.

    That text is longer than the anchor substring, so the new key is more selective. Identical pieces in one partition
    have already been matched, so only one representative is emitted.
    """
    seen = set()
    for record in pieces.to_pylist():
        lead = record["lead"]
        piece = record["piece"]
        partition_key = (record["key"], record["part"])
        min_offset = lead + min_length - len(piece)
        for low in range(min_offset - min_offset % offsets, lead + 1, offsets):
            high = low + offsets - 1
            start = max(lead - high, 0)
            subpiece = piece[start : lead - low + min_length]
            if (partition_key, lead - start, subpiece) not in seen:
                seen.add((partition_key, lead - start, subpiece))
                key = (
                    xxh3_64_intdigest(
                        piece[lead - low : lead - high + min_length], seed=low
                    )
                    - 2**63
                )
                yield record | {
                    "start": record["start"] + start,
                    "key": key,
                    "lead": lead - start,
                    "piece": subpiece,
                }
