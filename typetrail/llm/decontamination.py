"""Fuzzy matching of benchmark passages against a corpus, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits keeps m + 1 - (k + 1) * q of its
q-grams, on k + 1 adjacent diagonals (text position minus passage position). The filter counts shared q-grams in
overlapping bands of diagonals, so it has no false negatives, and only bands that reach this threshold are aligned. See
Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length" (2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typetrail.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    normalize_texts,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    slice_texts_by_bytes,
    hash_windows,
)
from typetrail.llm.workspace import stored
from typetrail.operators.skew import null_safe_join
from typetrail.shipping import distribute_package

_MATCHES = "array<struct<item_id: bigint, edits: bigint>>"
_BUCKET_BITS = 21
# Batch sizes that limit how many q-gram hits and alignments are held in memory.
_HITS_AT_ONCE = 2**20
_ALIGNMENTS_AT_ONCE = 2**12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a document.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item is split into
    passages of ``passage_length`` with 75% overlap; a shorter item is a single passage. The item matches if any passage
    matches with at most ``edit_rate`` edits per character. The edit budget is reduced for short passages so that at
    least one q-gram stays intact. Items below ``min_length`` are too short to indicate contamination and never match.
    """

    passage_length: int = 80
    min_length: int = 24
    edit_rate: float = 0.1
    q: int = 7

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_length <= self.passage_length
            and 0 <= self.edit_rate < 1 / self.q
        ):
            raise ValueError(
                "A rule needs q <= min_length <= passage_length and an edit_rate below 1 / q."
            )

    def budget(self, length):
        """Return the maximum number of edits allowed in a passage of the given length."""
        return np.minimum(
            np.int64(length * self.edit_rate + 1e-9), length // self.q - 1
        )

    def passage_starts(self, length: int) -> list[int]:
        """Return the passage start offsets for an item of the given length."""
        last_start = max(length - self.passage_length, 0)
        return (
            [*range(0, last_start, -(-self.passage_length // 4)), last_start]
            if length >= self.min_length
            else []
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_length: int = 2**21,
) -> DataFrame:
    """Add ``matches``: the items found anywhere in ``text`` and their minimum edit distances, sorted by ``item_id``.

    The benchmark (``item_id``, ``text``) is indexed and broadcast in blocks of ``block_length`` characters; a longer
    item gets its own block. Each block requires one scan of the corpus, and a single block needs no corpus shuffle.

    Null and empty texts on either side never match, and an empty benchmark yields no matches. Benchmark rows are
    deduplicated, and an item without an id is reported with a null ``item_id``. Documents are processed independently,
    so duplicate rows get the same result and empty input gives empty output. Any ``matches`` column is overwritten.
    """
    matched = _find_matching_rows(docs, benchmark, rule, block_length)
    return matched.select(
        F.col("row").withField("matches", F.col("matches")).alias("row")
    ).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_length: int = 2**21,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    return (
        _find_matching_rows(docs, benchmark, rule, block_length)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


class BenchmarkIndex:
    """Q-gram and passage index for a block of benchmark items, whose texts are concatenated in ``characters``."""

    def __init__(self, item_ids: list[int | None], texts: list[str], rule: MatchRule):
        self.rule = rule
        self.item_ids = pa.array(item_ids, pa.int64())
        self.characters, self.bounds = normalize_texts(
            pa.array(texts, pa.string()), digits=True
        )
        lengths = np.diff(self.bounds)
        lengths[lengths > 0] -= (
            self.characters[self.bounds[1:][lengths > 0] - 1] == SPACE
        )

        starts_by_item = [rule.passage_starts(length) for length in lengths.tolist()]
        self.passage_bounds = lengths_to_offsets(
            [len(starts) for starts in starts_by_item]
        )
        self.passage_items = offsets_to_parent_indices(self.passage_bounds)
        self.passage_starts = np.array(
            [start for starts in starts_by_item for start in starts], np.int64
        )
        self.passage_lengths = np.minimum(lengths, rule.passage_length)
        self.budgets = rule.budget(self.passage_lengths)
        self.least_shared = self.passage_lengths + 1 - (self.budgets + 1) * rule.q
        # A band is two adjacent strips of diagonals. No edit budget exceeds a strip's width, so each match fits a band.
        self.strip_bits = max(int(rule.budget(rule.passage_length)) - 1, 0).bit_length()
        self.place_bits = int(lengths.max()).bit_length()

        gram_counts = np.where(lengths >= rule.min_length, lengths - rule.q + 1, 0)
        positions = concat_ranges(self.bounds[:-1], gram_counts)
        buckets = self._buckets(self.characters)[positions]
        order = np.argsort(buckets, kind="stable")
        self.gram_items = offsets_to_parent_indices(lengths_to_offsets(gram_counts))[
            order
        ]
        self.gram_places = positions[order] - self.bounds[self.gram_items]
        self.gram_bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=2**_BUCKET_BITS)
        ).astype(np.int32)
        self.occupied = np.diff(self.gram_bounds) > 0

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching items and their minimum edit distances for each text."""
        characters, offsets = normalize_texts(texts, digits=True)
        # Pad between texts with more zeros than any edit budget, so that a match cannot span two texts.
        pad = 2**self.strip_bits + 1
        characters = np.insert(characters, np.repeat(offsets, pad), 0)
        offsets = offsets + pad * np.arange(len(offsets))

        min_edits = [{} for _ in range(len(texts))]
        for passages, diagonals in self._candidates(characters):
            edits, ends = self._align(characters, passages, diagonals)
            items = self.passage_items[passages]
            is_match = edits <= self.budgets[items]
            rows = (
                np.searchsorted(
                    offsets, ends - self.passage_lengths[items] // 2 - 1, "right"
                )
                - 1
            )
            for row, item, distance in zip(
                rows[is_match].tolist(),
                items[is_match].tolist(),
                edits[is_match].tolist(),
            ):
                min_edits[row][item] = min(distance, min_edits[row].get(item, distance))

        items, edits = (
            np.array([match for row in min_edits for match in row.items()], np.int64)
            .reshape(-1, 2)
            .T
        )
        matches = pa.StructArray.from_arrays(
            [self.item_ids.take(items), pa.array(edits)], ["item_id", "edits"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) for row in min_edits]).astype(np.int32),
            matches,
        )

    def _buckets(self, characters: np.ndarray) -> np.ndarray:
        return (hash_windows(characters, self.rule.q) >> (64 - _BUCKET_BITS)).view(
            np.int64
        )

    def _candidates(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passages, each paired with the first diagonal of a band that passes the q-gram filter."""
        buckets = self._buckets(characters)
        positions = np.flatnonzero(self.occupied.take(buckets))
        buckets = buckets[positions]
        bucket_starts = self.gram_bounds[buckets]
        hit_counts = self.gram_bounds[buckets + 1] - bucket_starts
        for batch in slice_by_size(hit_counts, _HITS_AT_ONCE):
            window = slice(batch.start, batch.stop + self.rule.passage_length)
            grams = concat_ranges(bucket_starts[window], hit_counts[window])
            passages, diagonals = self._filter(
                np.repeat(positions[window], hit_counts[window]), grams
            )
            for start in range(0, len(passages), _ALIGNMENTS_AT_ONCE):
                yield passages[start:][:_ALIGNMENTS_AT_ONCE], diagonals[start:][
                    :_ALIGNMENTS_AT_ONCE
                ]

    def _filter(
        self, positions: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Pack each q-gram hit into an integer key that sorts by item, strip and offset within the item.
        offsets = self.gram_places[grams]
        origin = positions[0] - 2**self.place_bits
        strips_per_item = ((positions[-1] - origin) >> self.strip_bits) + 2
        strips = self.gram_items[grams] * strips_per_item + (
            (positions - offsets - origin) >> self.strip_bits
        )
        hits = np.sort((strips << self.place_bits) + offsets)

        run_offsets = find_run_offsets(hits >> self.place_bits)
        bands = hits[run_offsets[:-1]] >> self.place_bits
        hit_counts = np.diff(run_offsets)
        hit_counts[:-1] += hit_counts[1:] * (np.diff(bands) == 1)
        bands = bands[hit_counts >= self.least_shared[bands // strips_per_item]]

        # These bands reach the threshold for the item as a whole. Now apply it to each passage.
        items = bands // strips_per_item
        passage_counts = np.diff(self.passage_bounds)[items]
        passages = concat_ranges(self.passage_bounds[items], passage_counts)
        bands = np.repeat(bands, passage_counts)
        items = np.repeat(items, passage_counts)
        min_keys = (
            np.stack([bands, bands + 1]) << self.place_bits
        ) + self.passage_starts[passages]
        max_keys = min_keys + self.passage_lengths[items] - self.rule.q
        hit_counts = (
            np.searchsorted(hits, max_keys, "right") - np.searchsorted(hits, min_keys)
        ).sum(axis=0)
        is_candidate = hit_counts >= self.least_shared[items]
        return passages[is_candidate], origin + (
            (bands[is_candidate] % strips_per_item) << self.strip_bits
        )

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance around its band and the alignment's end offset in the text."""
        items = self.passage_items[passages]
        strip_width = 2**self.strip_bits
        starts = self.passage_starts[passages]
        lengths = self.passage_lengths[items]
        shifts = np.arange(4 * strip_width, dtype=np.int32)[:, None]
        rows = np.arange(lengths.max())[:, None]
        window_starts = diagonals - strip_width + starts
        text_windows = text.take(
            window_starts + np.arange(len(shifts) + len(rows))[:, None], mode="clip"
        )
        patterns = self.characters.take(self.bounds[items] + starts + rows, mode="clip")

        # Compute the edit distance matrix row by row, indexed by diagonal. A match may start on any diagonal.
        costs = np.zeros((len(shifts), len(passages)), np.int32)
        for row, characters in enumerate(patterns):
            next_costs = costs + (text_windows[row : row + len(shifts)] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - shifts) + shifts,
                costs,
            )
        return costs.min(axis=0), window_starts + costs.argmin(axis=0) + lengths


def _find_matching_rows(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_length: int
) -> DataFrame:
    distribute_package(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("row"), "text", F.sha2("text", 256).alias("digest")
    )
    broadcast_index = None
    matches = F.array().cast(_MATCHES)
    match_dfs = []
    for index in _build_index_blocks(benchmark, rule, block_length):
        # Executors hold one block at a time, so materialize the previous block's matches before destroying it.
        if broadcast_index:
            match_dfs.append(
                stored(
                    rows.select("digest", F.explode(matches).alias("match")).distinct()
                )
            )
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        matches = _search_benchmark_index(broadcast_index)
    if match_dfs:
        merged = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(F.collect_list("match").alias("earlier"))
        )
        rows = null_safe_join(rows, merged, ["digest"], "left")
        matches = F.concat(matches, F.coalesce("earlier", F.array()))
    return rows.select("row", F.sort_array(F.array_distinct(matches)).alias("matches"))


def _search_benchmark_index(index: Broadcast) -> Column:
    @F.arrow_udf(_MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.search(texts[rows]) for rows in slice_texts_by_bytes(texts)]
        )

    return search("text")


def _build_index_blocks(
    benchmark: DataFrame, rule: MatchRule, block_length: int
) -> Iterator[BenchmarkIndex]:
    items = (
        benchmark.filter("text IS NOT NULL")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    item_ids, texts, length = [], [], 0
    # toLocalIterator runs one job per partition, so coalesce to avoid running many jobs on empty partitions.
    n_blocks = (
        benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_length + 1
    for item_id, text in items.coalesce(n_blocks).toLocalIterator():
        if texts and length + len(text) > block_length:
            yield BenchmarkIndex(item_ids, texts, rule)
            item_ids, texts, length = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        length += len(text)
    if texts:
        yield BenchmarkIndex(item_ids, texts, rule)
