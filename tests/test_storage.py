import gzip
import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    timestamp_at,
    get_file_mtimes,
    make_df,
    write_raw_file,
    raw_lines,
    collect_rows,
    sent_event,
    collect_column,
)
from typetrail.jobs.load import quarantine_by_schedule
from typetrail.operators.quarantine import document_totals, errors_by_type
from typetrail.operators.validation import error_record, validate
from typetrail.schemas import WORD_MISSED
from typetrail.sources.day_table import NULL_PARTITION, TableLayout
from typetrail.sources.files import Folder
from typetrail.sources.journal import Batch, Journal, UnreadableStateError
from typetrail.sources.quarantine_zone import QuarantineZone
from typetrail.sources.raw_zone import RawZone, landed_between

LAYOUT = TableLayout(
    {"id": "string", "time": "timestamp", "value": "int"}, "time", ("id",)
)


@pytest.fixture
def table(lake):
    return lake.table("things", LAYOUT)


@pytest.fixture
def things(spark):
    """Return a factory that builds a DataFrame from ``(id, days after February 1, value)`` tuples."""

    def build_df(*rows):
        return make_df(
            spark,
            LAYOUT.schema,
            [
                (row_id, None if day is None else timestamp_at(days=day), value)
                for row_id, day, value in rows
            ],
        )

    return build_df


def read_sorted_rows(table):
    return sorted(collect_rows(table.read(), "id", "value"))


def test_new_table_is_empty(table, things):
    table.append(things())
    assert (table.days(), table.read().columns, read_sorted_rows(table)) == (
        set(),
        list(LAYOUT.schema),
        [],
    )


def test_rows_are_partitioned_by_day_and_sorted(table, things):
    table.append(
        things(("c", 0, 1), ("a", 0, 2), ("b", 0, 3), ("d", 1, 4), ("e", None, 5))
    )
    assert table.days() == {"2026-02-01", "2026-02-02", NULL_PARTITION}
    (file,) = Path(table.path).glob("*/day=2026-02-01/*.parquet")
    assert pq.ParquetFile(file).read()["id"].to_pylist() == ["a", "b", "c"]


def test_read_range_prunes_partitions(table, things):
    table.append(things(*((str(day), day, 0) for day in (0, 1, 2, 3, None))))
    range_df = table.read_range(date(2026, 2, 2), date(2026, 2, 3))
    assert sorted(collect_column(range_df, "id")) == ["1", "2"]
    assert len(range_df.inputFiles()) == 2


def test_append_is_idempotent_per_batch(table, things):
    for batch in (Batch("w", 1), Batch("w", 1), Batch("other", 1), Batch("w", 2)):
        assert table.append(things((batch.writer, 0, batch.number)), batch).count() == 1
    assert read_sorted_rows(table) == [("other", 1), ("w", 1), ("w", 2)]
    with pytest.raises(ValueError, match="already past"):
        table.append(things(), Batch("w", 0))


def test_failed_write_leaves_table_unchanged(table, things):
    table.append(things(("a", 0, 1)))
    failing_df = (
        things(("b", 0, 2), ("c", 1, 0))
        .repartition(2)
        .withColumn("value", 1 / F.col("value"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_days(failing_df)
    assert read_sorted_rows(table) == [("a", 1)]


def test_partition_overwrite_does_not_modify_existing_files(table, things):
    table.append(things(("a", 0, 1), ("b", 1, 1)))
    mtimes_before = get_file_mtimes(table.path)
    assert table.replace_days(things(("c", 1, 2), ("d", 2, 2))) == {
        "2026-02-02",
        "2026-02-03",
    }
    assert read_sorted_rows(table) == [("a", 1), ("c", 2), ("d", 2)]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_merge_moves_rows_between_partitions_and_is_idempotent(table, things):
    table.append(
        things(
            ("moves", 0, 1),
            ("moves", None, 1),
            *[("doubled", 1, 1), ("stays", 1, 1)] * 2,
        )
    )
    source_df = things(("moves", 2, None), ("doubled", 1, 1), ("new", 3, 1))
    assert table.merge(source_df, ["id"]) == 3
    assert read_sorted_rows(table) == [
        ("doubled", 1),
        ("moves", None),
        ("new", 1),
        ("stays", 1),
        ("stays", 1),
    ]
    assert table.days() == {"2026-02-02", "2026-02-03", "2026-02-04"}
    mtimes_before = get_file_mtimes(table.path)
    assert table.merge(source_df, ["id"]) == 0
    assert get_file_mtimes(table.path) == mtimes_before


def test_compaction_preserves_rows_and_committed_batches(table, things):
    for batch_id in range(3):
        table.append(things(("a", 0, batch_id)), Batch("w", batch_id))
    assert [table.compact(threshold) for threshold in (3, 2)] == [set(), {"2026-02-01"}]
    table.append(things(("a", 0, 2)), Batch("w", 2))
    assert read_sorted_rows(table) == [("a", 0), ("a", 1), ("a", 2)]
    assert len(table.read().inputFiles()) == 1


def test_table_is_readable_after_deleting_unused_folders(lake, table, things):
    for batch_id in range(2):
        table.append(
            things(("a", 0, batch_id), ("b", batch_id + 1, batch_id)),
            Batch("w", batch_id),
        )
    table.compact()
    rows_before = read_sorted_rows(table)
    (unused_dir,) = lake.unused_folders()
    shutil.rmtree(unused_dir)
    assert (read_sorted_rows(table), table.read_last_batch("w").count()) == (
        rows_before,
        2,
    )


def test_journal_rejects_conflicting_write_and_corrupt_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read() == (0, {})
    for version in (9, 10):
        journal.write(version, {"n": version})
    assert journal.read() == (10, {"n": 10})
    with pytest.raises(FileExistsError):
        journal.write(10, {"n": 0})
    # Synthetic input: a truncated journal entry.
    (tmp_path / "000000000011.json").write_text('{"n"')
    with pytest.raises(UnreadableStateError):
        journal.read()


def test_raw_zone_reads_only_event_files_and_preserves_lines(lake):
    write_raw_file(lake, "a.json.gz", timestamp_at(), ["one", "", "   ", "\t", " 둘\r"])
    for ignored_filename in ("b.json", "c.JSON.GZ", "d.json.gz.tmp"):
        write_raw_file(lake, ignored_filename, timestamp_at(), ["stray"])
    assert collect_rows(lake.raw.read(), "line", "file_created_at") == [
        ("one", timestamp_at()),
        ("\t", timestamp_at()),
        (" 둘\r", timestamp_at()),
    ]


def test_large_file_is_split_across_partitions(spark, lake):
    write_raw_file(lake, "large.json.gz", timestamp_at(), [str(i) for i in range(1000)])
    write_raw_file(lake, "small.json.gz", timestamp_at(), ["1000"])
    lines_df = RawZone(spark, f"{lake.root}/raw", large_file_bytes=(100, 10**6)).read()
    assert sorted(map(int, collect_column(lines_df, "line"))) == list(range(1001))
    assert (
        max(collect_column(lines_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 200
    )


def test_files_outside_load_window_are_not_opened(lake):
    for second in (1, 2):
        write_raw_file(lake, f"{second}.json.gz", timestamp_at(second), [str(second)])
    # Synthetic input: invalid gzip files that fail the read if opened.
    for second in (0, 3):
        Path(
            lake.root,
            f"raw/2026/02/01/x.at-{int(timestamp_at(second).timestamp())}000000.json.gz",
        ).write_text("not gzip")
    assert sorted(
        collect_column(
            lake.raw.read().filter(landed_between(timestamp_at(0), timestamp_at(2))),
            "line",
        )
    ) == ["1", "2"]


def test_retry_completes_interrupted_append(spark, lake, monkeypatch):
    lines_df = make_df(
        spark,
        {"arrival_ts": "timestamp", "line": "string"},
        [(timestamp_at(days=day), str(day)) for day in range(3)],
    )
    original_move = Folder.move

    def fail_on_second_day(folder, name, new_name):
        if new_name.startswith("2026/02/02"):
            raise OSError("connection lost")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Folder, "move", fail_on_second_day)
        lake.raw.append(lines_df, Batch("w", 0))
    for _ in range(2):
        lake.raw.append(lines_df, Batch("w", 0))
    files = sorted(Path(lake.root, "raw").glob("2026/02/*/*.json.gz"))
    assert [gzip.decompress(file.read_bytes()) for file in files] == [
        b"0\n",
        b"1\n",
        b"2\n",
    ]


def test_quarantine_reads_new_and_legacy_documents(spark, lake):
    # Synthetic input: a duplicated non-JSON line and an event with an invalid payload.
    events = [
        "timed out",
        "timed out",
        sent_event(WORD_MISSED, {"speed": 0}),
        sent_event(),
    ]
    quarantine_by_schedule(lake, raw_lines(spark, events, timestamp_at(hours=7)))
    legacy_document = {
        "invalid_count": 5,
        "validation_errors": [{"error_type": "ValueError"}, {}],
    }
    Path(lake.root, "quarantine/2026/02/02/invalid_events_old.json").write_text(
        json.dumps(legacy_document, indent=2)
    )

    summary = collect_rows(
        lake.quarantine.summaries(), "batch_timestamp", "invalid_count", "error_summary"
    )
    assert summary == [
        (timestamp_at(hours=12), 3, [("ValidationError", 2), ("ValueError", 1)])
    ]
    assert sorted(collect_column(lake.quarantine.records(), "line")) == [
        "timed out",
        "timed out",
        json.dumps(events[2]),
    ]
    assert collect_rows(document_totals(lake.quarantine.documents())) == [(2, 0, 8)]
    error_counts = collect_rows(errors_by_type(lake.quarantine.documents()))
    assert error_counts == [("ValidationError", 2), ("ValueError", 2), ("unknown", 1)]


def test_large_quarantine_batch_is_split_into_self_contained_documents(spark, tmp_path):
    # Synthetic input: malformed lines, half of which are identical.
    lines = [f"broken {i}" for i in range(100)] + ["flood"] * 100
    invalid_df = validate(raw_lines(spark, lines)).withColumns(
        {"error": error_record(), "batch_timestamp": F.lit(timestamp_at())}
    )
    zone = QuarantineZone(spark, str(tmp_path), document_bytes=10_000)
    zone.append(invalid_df)
    documents = [
        json.loads(file.read_text())
        for file in tmp_path.glob("2026/02/01/invalid_events_*.json")
    ]
    assert sorted(
        line for document in documents for line in document["invalid_events"]
    ) == sorted(lines)
    for document in documents:
        assert document["error_summary"] == {
            "ValidationError": document["invalid_count"]
        }
        assert (
            document["invalid_count"]
            == len(document["invalid_events"])
            == len(document["validation_errors"])
            <= 40
        )
    assert collect_column(zone.summaries(), "invalid_count") == [200]
