import os
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.building import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from typetrail.llm import queries
from typetrail.llm.corpus import read_corpus
from typetrail.llm.framing import CorruptRecord, crc32c, frame_records, unframe_records
from typetrail.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)

EDGE_CASE_TEXTS = [
    "It's 'll 're x'd",
    "a ́b ᄀ ᅡ",
    "ΟΔΟΣ ΟΔΟΣ.",
    "a<|endoftext|> b",
    "a b\x1cc\x85d",
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_rows(tokenizer_path, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksum_matches_reference_crc32c():
    messages = [
        b"123456789",
        bytes(32),
        *(Random(size).randbytes(size) for size in (*range(131), 4096, 70_001)),
    ]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]
    assert crc32c(messages)[:2].tolist() == [0xE3069283, 0x8A9136AA]


def test_frames_record_with_length_and_masked_checksums():
    def pack_masked_crc(message):
        crc = bitwise_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length_prefix = struct.pack("<Q", 3)
    assert frame_records([b"abc"]) == [
        length_prefix
        + pack_masked_crc(length_prefix)
        + b"abc"
        + pack_masked_crc(b"abc")
    ]


def test_detects_corruption_in_any_byte():
    # The record is corrupted deliberately.
    (record,) = frame_records([b"payload"])
    bit_flipped_records = [
        record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for offset in range(len(record))
    ]
    for corrupt_record in [*bit_flipped_records, record[:-1], b""]:
        with pytest.raises(CorruptRecord):
            unframe_records([corrupt_record])


def test_token_records_query_matches_whole_text_encoding(spark, sample_dir):
    expected = encode_reference_rows(
        get_tokenizer_path(),
        sorted(collect_rows(read_corpus(spark, sample_dir), "doc_id", "text")),
        2,
    )
    start_offsets = accumulate((len(token_ids) for _, token_ids in expected), initial=0)
    assert sorted(collect_rows(queries.token_records(spark, sample_dir))) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), start in zip(expected, start_offsets)
    ]


@pytest.mark.parametrize(
    ("name", "wordwise", "end_id"),
    [(queries.TOKENIZER_FILE, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_with_ordered_and_shuffled_reads(
    spark, tmp_path, small_tasks, name, wordwise, end_id
):
    rng, path = Random(3), str(tmp_path / "a set")
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 20) for _ in range(80)),
                generate_text(rng, 100_000),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    manifest = write_token_records(
        docs, path, get_tokenizer_path(name), end_id, wordwise, shard_bytes=500
    )
    assert manifest.count() == len(list(Path(path).glob("*.index"))) > 8

    records = read_token_records(spark, path).orderBy("start").collect()
    ordered_rows = [(r.doc_id, tuple(r.token_ids)) for r in records]
    assert Counter(ordered_rows) == Counter(
        encode_reference_rows(get_tokenizer_path(name), rows, end_id)
    )
    assert [r.doc_id for r in records] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [r.start for r in records] == list(
        accumulate((r.n_tokens for r in records[:-1]), initial=0)
    )

    shuffled_rows, same_seed_rows, other_seed_rows = (
        [
            (r.doc_id, tuple(r.token_ids))
            for r in read_shuffled(spark, path, seed).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert ordered_rows != shuffled_rows == same_seed_rows != other_seed_rows
    assert Counter(shuffled_rows) == Counter(other_seed_rows) == Counter(ordered_rows)


@pytest.mark.parametrize("ending", ["records", "index"])
def test_read_fails_on_truncated_file(spark, tmp_path, ending):
    write_token_records(
        documents(spark, ["one", "two"]), str(tmp_path / "set"), get_tokenizer_path(), 2
    )
    shard_file = min(tmp_path.glob(f"set/*.{ending}"))
    shard_file.write_bytes(shard_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecord"):
        read_token_records(spark, str(tmp_path / "set")).collect()


def test_write_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, ["one"]), str(tmp_path), get_tokenizer_path(), 2
        )


def test_handles_empty_input(spark):
    assert queries.encode_and_verify(documents(spark, [])).isEmpty()
