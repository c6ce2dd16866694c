"""Sharded storage of token ids as framed binary records, with a per-shard offset index for shuffled reads.

A dataset is a directory containing:

- ``<shard>.records``: one record per document (see ``framing``). The payload is ``doc_id`` (int64), a not-null flag for
  that id (1 byte), the byte width of a token id (1 byte) and the token ids, all little-endian.
- ``<shard>.index``: the start offset of every record and the end offset of the last one, as uint64.
- ``manifest/``: a Parquet table of the shards. It is written last, and readers ignore shards that it does not list.
"""

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from typetrail.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    slice_by_size,
    split_words,
    slice_texts_by_bytes,
)
from typetrail.llm.corpus import text_or_empty
from typetrail.llm.framing import CorruptRecord, frame_records, unframe_records
from typetrail.llm.workspace import stored
from typetrail.operators.running import Cuts, sum_before, with_totals
from typetrail.session import shuffle_parallelism
from typetrail.shipping import distribute_package
from typetrail.sources.files import Folder

_HEADER = struct.Struct("<q?B")
_MANIFEST_SCHEMA = "shard string, n_records bigint, n_tokens bigint"
_ENCODE_BYTES = _READ_BYTES = 4 * 2**20
_WORD_CACHE_BYTES = 32 * 2**20


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    wordwise: bool = False,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the dataset to a new directory and return its manifest.

    Read in name order, the shards are sorted by ascending ``doc_id``, nulls last. Each holds up to roughly
    ``shard_bytes`` of text. A null or empty text produces only the EOS id, duplicate rows each produce a record, empty
    input produces an empty manifest, and other columns are ignored.

    Set ``wordwise`` if the tokenizer drops whitespace and no token spans it. Each distinct word is then encoded once,
    which produces the same ids several times faster.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max([eos_id, *tokenizer.get_vocab().values()]) < 2**16 else "<u4"
    )
    definition = spark.sparkContext.broadcast(tokenizer.to_str())
    base_uri = _to_arrow_uri(folder)
    distribute_package(spark)
    folder.create_folder("")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(definition, wordwise)
        shards = (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"], shard_bytes)
        )
        for shard_index, shard in enumerate(shards):
            name, records, n_tokens = (
                f"{TaskContext.get().partitionId():07}-{shard_index:05}",
                [],
                0,
            )
            for rows in slice_texts_by_bytes(shard["text"], _ENCODE_BYTES):
                ids, offsets = encode(shard["text"][rows])
                ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                records += _serialize_records(
                    shard["doc_id"][rows].to_pylist(), ids, offsets
                )
                n_tokens += len(ids)
            _write_atomically(base_uri, f"{name}.records", records)
            _write_atomically(
                base_uri,
                f"{name}.index",
                [
                    lengths_to_offsets([len(record) for record in records])
                    .astype("<u8")
                    .tobytes()
                ],
            )
            yield pa.record_batch(
                {"shard": [name], "n_records": [len(records)], "n_tokens": [n_tokens]}
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    sorted_texts = texts.repartitionByRange(
        shuffle_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return stored(
        sorted_texts.mapInArrow(write_shards, _MANIFEST_SCHEMA),
        f"{folder.path}/manifest",
    )


def read_token_records(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Read all records as ``doc_id``, ``start`` (the number of preceding tokens), ``n_tokens`` and ``token_ids``.

    Token ids are returned as an array, or as little-endian uint32 bytes if ``packed``. A corrupt shard fails the read.
    """
    base_uri = _to_arrow_uri(Folder(spark, path))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets = _read_index(base_uri, shard)
            start = shard["start"]
            lengths = np.diff(offsets)
            for rows in slice_by_size(lengths, _READ_BYTES):
                records = _parse_records(
                    _read_records(
                        base_uri, shard["shard"], offsets[rows], lengths[rows]
                    ),
                    packed,
                )
                starts = start + lengths_to_offsets(records["n_tokens"].to_numpy())
                yield records.add_column(1, "start", pa.array(starts[:-1]))
                start = starts[-1]

    manifest = _read_manifest(spark, path).withColumn("all", F.lit(0))
    with_starts = with_totals(
        manifest,
        Cuts.sample(manifest, "all", ["shard"]),
        start=sum_before(F.col("n_tokens")),
    )
    shards = with_starts.repartition(shuffle_parallelism(spark))
    return shards.mapInArrow(
        read_shards, f"doc_id bigint, start bigint, {_token_columns(packed)}"
    )


def read_shuffled(
    spark: SparkSession, path: str, seed: int, packed: bool = False
) -> DataFrame:
    """Read each record once, in seeded random order. Only index entries are sorted; records are fetched by offset."""
    base_uri = _to_arrow_uri(Folder(spark, path))

    def list_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets = _read_index(base_uri, shard)
            shard_names = pa.repeat(shard["shard"], shard["n_records"])
            yield pa.record_batch(
                {
                    "shard": shard_names,
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
            )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["length"].to_numpy(), _READ_BYTES)
        ):
            file_order = pc.sort_indices(
                entries, [("shard", "ascending"), ("offset", "ascending")]
            )
            shards, offsets, lengths = (
                np.asarray(column) for column in entries.take(file_order).columns
            )
            runs = find_run_offsets(shards)
            records = [
                _read_records(base_uri, shards[a], offsets[a:b], lengths[a:b])
                for a, b in zip(runs, runs[1:])
            ]
            yield _parse_records(list(chain.from_iterable(records)), packed).take(
                pc.sort_indices(file_order)
            )

    shards = _read_manifest(spark, path).repartition(shuffle_parallelism(spark))
    entries = shards.mapInArrow(
        list_index_entries, "shard string, offset bigint, length bigint"
    )
    shuffled = entries.orderBy(
        F.xxhash64(F.lit(seed), "shard", "offset"), "shard", "offset"
    )
    return shuffled.mapInArrow(
        fetch_records, f"doc_id bigint, {_token_columns(packed)}"
    )


class _WordwiseEncoder:
    """Encodes texts word by word, with a size-limited word cache that is reused across batches."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, offsets = split_words(texts.cast(pa.string()))
        # Look up the cached words in this batch's vocabulary, since that direction builds the smaller hash table.
        batch_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss)
        new_ids, new_offsets = _encode(self.tokenizer, new_words)
        lookup = pa.concat_arrays(
            [self.ids, pa.ListArray.from_arrays(new_offsets.astype(np.int32), new_ids)]
        )
        cache_indices[is_cache_miss] = np.arange(len(self.ids), len(lookup))
        if self.words.nbytes + new_words.nbytes + lookup.nbytes <= _WORD_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), lookup
        ids = lookup.take(cache_indices).take(word_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]


@lru_cache(maxsize=1)
def _get_encoder(
    definition: Broadcast, wordwise: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a cached encoder, shared by all tasks of a write that run in this process."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordwiseEncoder(tokenizer)
        if wordwise
        else lambda texts: _encode(tokenizer, texts)
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chunks, lengths = [np.empty(0, np.int32)], []
    # Encodings are many times larger than their text, so use small batches that fit in the CPU cache.
    for rows in slice_texts_by_bytes(texts, 2**10):
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
        lengths.extend(map(len, ids))
    return np.concatenate(chunks), lengths_to_offsets(lengths)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    distribute_package(spark)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _token_columns(packed: bool) -> str:
    return f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"


def _to_arrow_uri(folder: Folder) -> str:
    """Return the folder's URI in the form that Arrow filesystems expect."""
    return quote(folder.uri.rstrip("/"), safe=":/%@").replace("s3a://", "s3://")


def _serialize_records(
    doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    payloads = [
        _HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize)
        + ids[start:end].tobytes()
        for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
    ]
    return frame_records(payloads)


def _write_atomically(base_uri: str, name: str, chunks: list[bytes]) -> None:
    """Write a file atomically, so that a retried task can safely overwrite it."""
    file_system, folder = FileSystem.from_uri(base_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=2**20) as file:
        file.writelines(chunks)
    file_system.move(temp_path, f"{folder}/{name}")


def _open_input_file(base_uri: str, name: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(base_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def _read_index(base_uri: str, shard: dict) -> np.ndarray:
    with _open_input_file(base_uri, f"{shard['shard']}.index") as file:
        content = file.read()
    if len(content) != 8 * (shard["n_records"] + 1):
        raise CorruptRecord(
            f"The index of shard {shard['shard']} does not match the manifest."
        )
    return np.frombuffer(content, "<i8")


def _read_records(
    base_uri: str, shard: str, offsets: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Read the records at the given offsets, coalescing adjacent records into a single read."""
    records = []
    cumulative_lengths = lengths_to_offsets(lengths)
    runs = find_run_offsets(offsets - cumulative_lengths[:-1])
    with _open_input_file(base_uri, f"{shard}.records") as file:
        for run_start, run_end in zip(runs, runs[1:]):
            buffer_offsets = (
                cumulative_lengths[run_start : run_end + 1]
                - cumulative_lengths[run_start]
            ).tolist()
            content = file.read_at(buffer_offsets[-1], offsets[run_start])
            records.extend(
                content[start:end]
                for start, end in zip(buffer_offsets, buffer_offsets[1:])
            )
    return records


def _parse_records(records: list[bytes], packed: bool) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in unframe_records(records):
        doc_id, has_id, width = _HEADER.unpack_from(payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(np.frombuffer(payload, f"<u{width}", offset=_HEADER.size))
    ids = np.concatenate(sequences, dtype="<u4")
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    if packed:
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        token_ids = pa.Array.from_buffers(pa.binary(), len(sequences), buffers)
    else:
        token_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": np.diff(offsets),
            "token_ids": token_ids,
        }
    )
