"""Run the jobs, streams and named queries from a shell or a scheduler. The exit code is 0 on success."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from typetrail import schemas
from typetrail.functions.times import to_utc
from typetrail.jobs import backfill, maintenance
from typetrail.jobs.ingest import audit_ingest, ingest
from typetrail.jobs.load import load_flat_events, load_tables
from typetrail.jobs.publish import refresh_dashboard, seed_catalog
from typetrail.jobs.reprocess import (
    reprocess_lake_quarantine,
    get_unresolved_quarantine_lines,
)
from typetrail.jobs.scheduled import ScheduledLoad
from typetrail.plans.index import named_queries
from typetrail.session import build_session
from typetrail.sources.exports import read_parquet_stream, read_word_packs
from typetrail.sources.lake import Lake
from typetrail.sources.raw_zone import RawZone
from typetrail.streaming import loads, monitors, outcomes, scoreboard, sittings

# A file may still be on its way into the raw zone when its landing time has passed.
SETTLING_TIME = timedelta(minutes=1)

LOADS = {"scheduled_load": load_tables, "flat_load": load_flat_events}
EVENT_STREAMS = {
    "dedup": loads.start_dedup,
    "sittings": sittings.start_sittings,
    "game-outcomes": outcomes.start_game_outcomes,
    "event-counts": monitors.start_event_counts,
    "leaderboard": monitors.start_leaderboard,
    "scoreboard": scoreboard.start_scoreboard,
}
RAW_ZONE_STREAMS = ("load", "validation-alerts")
# The times and days that some named queries take.
QUERY_OPTIONS = {
    "watermark": datetime,
    "batch_start": datetime,
    "split": datetime,
    "first_day": date,
    "last_day": date,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, on the given session or on a new one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("typetrail").setLevel(logging.INFO)
    if arguments.run is _queries:
        _queries()
        return 0
    spark = spark or build_session(arguments.master)
    return (
        arguments.run(
            Lake(spark, arguments.lake) if "lake" in arguments else spark, arguments
        )
        or 0
    )


def _ingest(lake: Lake, arguments: Arguments) -> None:
    """Land a Parquet table of uploads in the raw zone, keep receipts and refused bodies, and print the counts."""
    print(
        json.dumps(
            asdict(
                ingest(
                    lake, _read_parquet(lake, arguments.uploads, schemas.UPLOADS_SCHEMA)
                )
            )
        )
    )


def _audit_ingest(lake: Lake, arguments: Arguments) -> None:
    """Balance each day's receipts against the raw zone and the refused uploads."""
    _write_or_show(audit_ingest(lake).orderBy("day", ascending=False), arguments)


def _load(lake: Lake, arguments: Arguments) -> int:
    """Load the raw files that are newer than the watermark, and print a report."""
    name = "flat_load" if arguments.flat else "scheduled_load"
    report = ScheduledLoad(lake, name, LOADS[name]).run(
        arguments.until or datetime.now(UTC) - SETTLING_TIME
    )
    outcome = {
        "succeeded": report.succeeded,
        "watermark": report.watermark,
        "error": report.error,
    }
    print(json.dumps(outcome | asdict(report.counts), default=str))
    if report.succeeded and arguments.dashboard:
        refresh_dashboard(lake, arguments.dashboard)
    return 0 if report.succeeded else 1


def _rebuild_attempts(lake: Lake, arguments: Arguments) -> None:
    """Build the last seven days of the attempts table again from the raw zone."""
    now = datetime.now(UTC)
    print(
        *sorted(
            maintenance.rebuild_recent_attempts(
                lake, arguments.last_day or now.date(), now
            )
        )
    )


def _reprocess(lake: Lake, _: Arguments) -> None:
    """Repair quarantined events and land those that now pass."""
    reprocess_lake_quarantine(lake, datetime.now(UTC))


def _recover(lake: Lake, _: Arguments) -> None:
    """Reprocess the quarantine and run the continuous load, which pairs repaired games with what it loaded before."""
    loads.recover_quarantined_events(lake)
    print(get_unresolved_quarantine_lines(lake).count(), "events remain in quarantine")


def _compact_raw(lake: Lake, arguments: Arguments) -> None:
    """Copy the new files of the raw zone into another zone, as a few large files per day."""
    target = RawZone(lake.spark, arguments.target)
    watermarks = {
        time for name in LOADS for time in ScheduledLoad(lake, name).progress().borders
    }
    copied = maintenance.compact_raw_zone(
        lake.raw, target, arguments.first_day, arguments.last_day, watermarks
    )
    print(copied, "files copied")


def _compact_tables(lake: Lake, arguments: Arguments) -> None:
    """Rewrite the days of the curated tables that many loads have appended to."""
    for table in lake.curated_tables():
        table.compact(arguments.more_than)


def _unused_folders(lake: Lake, _: Arguments) -> None:
    """List the table folders that no longer count. Nothing is deleted."""
    for folder in lake.unused_folders():
        print(folder)


def _migrate(lake: Lake, arguments: Arguments) -> int:
    """Fill the sessions and attempts tables from an event log. Fails if both were migrated before."""
    events = _read_parquet(lake, arguments.events, schemas.EVENT_LOG_SCHEMA)
    now = datetime.now(UTC)
    migrations = {
        "sessions": backfill.migrate_sessions,
        "attempts": backfill.migrate_attempts,
    }
    outcome = {
        name: "migrated" if migrate(lake, events, now) else "skipped"
        for name, migrate in migrations.items()
    }
    print(json.dumps(outcome))
    return 0 if "migrated" in outcome.values() else 1


def _upsert_attempts(lake: Lake, arguments: Arguments) -> None:
    """Merge the typed events of an event log into the attempts table."""
    backfill.upsert_attempts(
        lake,
        _read_parquet(lake, arguments.events, schemas.EVENT_LOG_SCHEMA),
        datetime.now(UTC),
    )


def _upsert_sessions(lake: Lake, arguments: Arguments) -> None:
    """Merge the finished games of an event log into the sessions table."""
    events = _read_parquet(lake, arguments.events, schemas.EVENT_LOG_SCHEMA)
    backfill.upsert_sessions(lake, events, datetime.now(UTC), arguments.since)


def _dedup_events(lake: Lake, arguments: Arguments) -> None:
    """Store the first arrival of each event of an event log."""
    maintenance.deduplicate_events(
        lake, _read_parquet(lake, arguments.events, schemas.EVENT_LOG_SCHEMA)
    )


def _repair_sessions(lake: Lake, _: Arguments) -> None:
    """Store the sessions table with one row per finished game."""
    maintenance.repair_sessions(lake, lake.sessions.read())


def _seed_catalog(lake: Lake, arguments: Arguments) -> None:
    """Add the words of script files to the word catalog."""
    packs = read_word_packs(lake.spark, arguments.pack)
    print(seed_catalog(lake, packs).count(), "words added")


def _dashboard(lake: Lake, arguments: Arguments) -> None:
    """Write or refresh dashboard.json in a folder."""
    refresh_dashboard(lake, arguments.output)


def _stream(lake: Lake, arguments: Arguments) -> None:
    """Start or resume a stream."""
    name, every = arguments.name, arguments.every
    if (name in RAW_ZONE_STREAMS) == bool(arguments.input):
        raise SystemExit(
            f"All streams need --input except {' and '.join(RAW_ZONE_STREAMS)}, which read the raw zone."
        )

    def rows(schema: schemas.Schema) -> DataFrame:
        return read_parquet_stream(
            lake.spark, arguments.input, schemas.to_ddl(schema), arguments.max_files
        )

    if name == "load":
        query = loads.start_load(lake, every, arguments.max_files)
    elif name == "validation-alerts":
        query = monitors.start_validation_alerts(
            lake, lake.raw.stream(arguments.max_files), every
        )
    elif name == "ingest":
        query = loads.start_ingest(lake, rows(schemas.UPLOADS_SCHEMA), every)
    elif name == "word-stats":
        query = monitors.start_word_stats(
            lake, rows(schemas.ATTEMPTS_SCHEMA), lake.word_catalog.read(), every
        )
    else:
        query = EVENT_STREAMS[name](lake, rows(schemas.EVENT_LOG_SCHEMA), every)
    query.awaitTermination()


def _sql(lake: Lake, arguments: Arguments) -> None:
    """Run Spark SQL over the views sessions, attempts, events, word_catalog, receipts and refused_uploads."""
    lake.create_views()
    _write_or_show(lake.spark.sql(arguments.statement), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query over a folder of exported tables."""
    query = named_queries()[arguments.name]
    options = {
        name: getattr(arguments, name)
        for name in QUERY_OPTIONS
        if getattr(arguments, name)
    }
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{arguments.name} takes no {' or '.join(sorted(unknown))}.")
    _write_or_show(query(spark, arguments.data_dir, **options), arguments)


def _queries() -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _past_time(text: str) -> datetime:
    time = to_utc(datetime.fromisoformat(text))
    if time > datetime.now(UTC):
        raise argparse.ArgumentTypeError(
            "a watermark in the future would skip the files that land until then"
        )
    return time


def _read_parquet(lake: Lake, path: str, schema: schemas.Schema) -> DataFrame:
    return lake.spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="typetrail", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *positionals: str, on_lake: bool = True
    ) -> argparse.ArgumentParser:
        title = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(title, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if on_lake:
            added.add_argument("lake", help="the root folder of the lake")
        for name in positionals:
            added.add_argument(name)
        return added

    command(_ingest, "uploads")
    load = command(_load)
    load.add_argument(
        "--until",
        type=_past_time,
        help="the latest landing time (default: a minute ago)",
    )
    load.add_argument(
        "--flat",
        action="store_true",
        help="fill the flat events table, with strict validation",
    )
    load.add_argument(
        "--dashboard",
        metavar="FOLDER",
        help="refresh the dashboard there after a successful load",
    )
    command(_rebuild_attempts).add_argument(
        "--last-day", type=date.fromisoformat, help="default: today"
    )
    command(_reprocess)
    command(_recover)
    compaction = command(_compact_raw, "target")
    compaction.add_argument("--first-day", type=date.fromisoformat)
    compaction.add_argument("--last-day", type=date.fromisoformat)
    command(_compact_tables).add_argument(
        "--more-than", type=int, default=8, help="appends per day (default: 8)"
    )
    command(_unused_folders)
    command(_migrate, "events")
    command(_upsert_attempts, "events")
    upsert = command(_upsert_sessions, "events")
    upsert.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="the first new arrival time",
    )
    command(_dedup_events, "events")
    command(_repair_sessions)
    command(_seed_catalog).add_argument(
        "--pack", nargs=2, action="append", required=True, metavar=("LANG", "PATH")
    )
    command(_dashboard, "output")

    stream = command(_stream)
    stream.add_argument(
        "name", choices=["ingest", *RAW_ZONE_STREAMS, "word-stats", *EVENT_STREAMS]
    )
    stream.add_argument(
        "--input",
        help="the folder in which Parquet files of uploads, attempts or events appear",
    )
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes' (default: take what is there and stop)",
    )
    stream.add_argument("--max-files", type=int, help="the most files in one increment")

    command(_queries, on_lake=False)
    query = command(_query, on_lake=False)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    for option, kind in QUERY_OPTIONS.items():
        takers = [
            name
            for name, run in named_queries().items()
            if option in inspect.signature(run).parameters
        ]
        query.add_argument(
            f"--{option.replace('_', '-')}",
            type=kind.fromisoformat,
            help=f"for {', '.join(takers)}",
        )
    for reader in (query, command(_sql, "statement"), command(_audit_ingest)):
        reader.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        reader.add_argument(
            "--show", type=int, default=20, help="the number of rows to print otherwise"
        )
    return parser
