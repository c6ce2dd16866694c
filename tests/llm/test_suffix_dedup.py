import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from tests.building import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from typetrail.llm import queries, suffix_dedup
from typetrail.llm.arrays import HASH_MULTIPLIER
from typetrail.llm.corpus import read_corpus
from typetrail.llm.suffix_dedup import remove_duplicate_substrings
from typetrail.llm.suffix_sort import Suffixes
from typetrail.session import overridden


def brute_force_substring_dedup(rows, min_length):
    """Yield the document ID, text, removed spans and retained bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield *row, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_dedup_results(result):
    rows = result.collect()
    return Counter(
        (r.doc_id, r.text, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in rows
    )


# Force hash collisions: all anagrams collide with base 1, and all inputs collide with base 0.
@pytest.mark.parametrize("base", [HASH_MULTIPLIER, np.uint64(1), np.uint64(0)])
def test_suffixes_are_sorted_even_if_hashes_collide(base):
    text = bytes(Random(15).choices(b"\0a\xff", [1, 8, 1], k=400))
    bounds = np.array([0, 1, 3, 10, 141, 400])
    suffixes = [text[start : start + 50] for start in range(len(text))]
    lengths = np.array([len(suffix) for suffix in suffixes])
    order, lcp_lengths = Suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), lengths, base
    ).sort(bounds)
    for start, end in zip(bounds, bounds[1:]):
        expected = sorted(suffixes[start:end])
        assert [suffixes[index] for index in order[start:end]] == expected
        assert lcp_lengths[start:end].tolist() == [
            -1,
            *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
        ]


def test_collision_free_hashes_sort_without_bytewise_fallback():
    text = bytes(Random(16).choices(b"ab", [9, 1], k=333))
    starts = np.arange(len(text))
    suffixes = Suffixes(np.frombuffer(text, np.uint8), starts, len(text) - starts)
    order = suffixes._mergesort(np.zeros_like(starts), np.full_like(starts, len(text)))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize(
    ("min_length", "bucket_size"), [(200, 1024), (200, 4), (23, 3), (2, 50), (1, 50)]
)
def test_substring_dedup_matches_brute_force(spark, min_length, bucket_size):
    rng = Random(17)
    passage = generate_text(rng, 70, "ka lo é 사")
    original = generate_text(rng, 300)
    texts = [
        generate_text(rng, rng.randrange(40))
        + passage
        + generate_text(rng, rng.randrange(40))
        for _ in range(30)
    ]
    texts += ["".join(apply_random_edits(rng, original, 9, "xy")) for _ in range(6)]
    texts += ["".join(rng.choices("ab", [60, 1], k=900)) for _ in range(3)]
    rows = [
        *enumerate([*texts, "z" * 201, "q" * 200, "w" * 199, "w" * 199]),
        *EDGE_CASE_ROWS,
        (None, passage),
        (0, original),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result = remove_duplicate_substrings(docs, min_length, bucket_size)
    assert collect_dedup_results(result) == Counter(
        brute_force_substring_dedup(rows, min_length)
    )
    assert result.columns == [*docs.columns, "removed_spans"]


def test_removes_duplicate_at_end_of_very_long_text(spark):
    long_text = generate_text(Random(18), 400_000)
    passage = generate_text(Random(19), 50).upper()
    first, second = (
        remove_duplicate_substrings(
            documents(spark, [long_text + passage, f"<{passage}>"])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (first.kept_bytes == long_text.encode(), second.kept_bytes) == (True, b"<>")


def test_duplicate_rows_process_each_bucket_once_per_row(spark, monkeypatch):
    original_cut_pieces = suffix_dedup._cut_pieces
    bucket_count = spark.sparkContext.accumulator(0)

    def spy_cut_pieces(min_length, batches):
        for batch in batches:
            bucket_count.add(len(batch["buckets"].flatten()))
            yield from original_cut_pieces(min_length, [batch])

    monkeypatch.setattr(suffix_dedup, "_cut_pieces", spy_cut_pieces)
    rows = [(None, generate_text(Random(25), 100))] * 500
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows))
    ) == Counter(brute_force_substring_dedup(rows, 200))
    assert 0 < bucket_count.value <= 20 * len(rows)


def test_removes_very_long_run_of_identical_bytes(spark):
    result = remove_duplicate_substrings(
        documents(spark, ["<" + "a" * 2_000_000 + ">"])
    ).first()
    assert (list(map(tuple, result.removed_spans)), result.kept_bytes) == (
        [(1, 2_000_001)],
        b"<>",
    )


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(read_corpus(spark, small_dir), "doc_id", "text")
    assert sorted(collect_rows(queries.repeated_passages(spark, small_dir))) == sorted(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force_substring_dedup(rows, 200)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows))
    ) == Counter((*row, (), b"") for row in rows)
