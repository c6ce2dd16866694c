"""Batches of texts as flat NumPy arrays, for use inside tasks.

A batch is a pair of ``values`` and ``bounds``: text ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
"""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")
# The odd number nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of consecutive runs with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the text that owns it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each start."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which no column changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changes)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """The sum of each text's values, 0 if it has none."""
    filled = bounds[1:] > bounds[:-1]
    totals = np.zeros(len(filled), dtype)
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return totals


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to ``limit`` at most. A larger element is a slice of its own."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int = 2**18) -> Iterator[slice]:
    """Slices of whole texts with about ``limit`` bytes, so that arrays with an entry per character stay small."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values, and their bounds. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts, and their bounds. Null is empty, and broken UTF-8 becomes U+FFFD."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in decoded])


def normalize_texts(texts: pa.Array, digits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters, and digits if wanted, with one space for each run of anything else that follows them."""
    points, bounds = to_code_points(texts)
    points = _build_normalization_table(digits).take(points)
    solid = points != SPACE
    follows_solid = np.concatenate([[False], solid])
    follows_solid[bounds] = False
    kept = solid | follows_solid[:-1]
    return points[kept], lengths_to_offsets(segment_sums(kept, bounds, np.int64))


@cache
def _build_normalization_table(digits: bool) -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = points.view("U1")
    table = np.where(
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters),
        points,
        SPACE,
    )
    for point in np.flatnonzero(np.strings.istitle(characters) & (table != SPACE)):
        table[point] = ord(chr(point).lower()[0])
    return table


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, the place of every word among them, and the texts' bounds."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten().dictionary_encode()
    places = words.indices.to_numpy()
    bounds = lists.offsets.to_numpy()
    # White space at either end of a text leaves an empty word.
    empty = np.flatnonzero(places == pc.index(words.dictionary, "").as_py())
    # Arrow would keep the memory that it has freed, although what follows is mostly NumPy's work.
    del lists
    pa.default_memory_pool().release_unused()
    return (
        words.dictionary,
        np.delete(places, empty),
        bounds - np.searchsorted(empty, bounds),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def permute_hashes(keys: np.ndarray, salt) -> np.ndarray:
    """For each salt, another permutation of the 64-bit numbers. The high bits of the result are the best mixed."""
    mixed = keys >> 29
    mixed ^= keys
    mixed += salt
    mixed *= HASH_MULTIPLIER
    return mixed


def hash_ngrams(
    symbols: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, a hash of the n-gram that ends at each symbol. Texts are padded at their start."""
    before = np.zeros(len(symbols) + 1, np.uint64)
    for _ in range(order):
        keys = permute_hashes(before[:-1], symbols)
        yield keys
        before[1:] = keys
        before[bounds] = ~HASH_MULTIPLIER


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive symbols, built up by doubling the width."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    hashes, covered = symbols.astype(np.uint64), 1
    for digit in f"{width:b}"[1:]:
        doubled = hashes[:-covered] * np.uint64(
            pow(int(HASH_MULTIPLIER), covered, 2**64)
        )
        doubled += hashes[covered:]
        hashes, covered = doubled, 2 * covered
        if digit == "1":
            hashes = hashes[:-1] * HASH_MULTIPLIER + symbols[covered:]
            covered = covered + 1
    hashes *= HASH_MULTIPLIER
    return hashes
