"""The scheduler's entry point: load the raw files that have landed since the last successful run.

A run checkpoints its pending interval, writes the outputs and only then advances the watermark. After a
failure, the next run retries the pending interval. Outputs that have already committed the batch skip it,
so no data is lost or duplicated regardless of where the run failed.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from typetrail.functions.times import EPOCH, to_utc
from typetrail.jobs.load import LoadContext, LoadCounts, load_tables
from typetrail.sources.journal import Batch, Journal, UnreadableStateError
from typetrail.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCheckpoint:
    """Persisted load state. Files have been loaded up to ``watermark`` and validated up to ``scanned_until``."""

    version: int = 0
    watermark: datetime = EPOCH
    scanned_until: datetime = EPOCH
    pending_until: datetime | None = None

    @property
    def borders(self) -> set[datetime]:
        """The file arrival times that the next run uses as interval boundaries."""
        return {self.watermark, self.scanned_until, self.pending_until} - {None}


@dataclass(frozen=True)
class RunReport:
    """The result of a run. ``watermark`` is None only if the stored watermark could not be read."""

    counts: LoadCounts
    watermark: datetime | None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


class ScheduledLoad:
    """An incremental load with its own watermark, stored under ``name``."""

    def __init__(
        self,
        lake: Lake,
        name: str = "scheduled_load",
        load_fn: Callable[[Lake, DataFrame, LoadContext], LoadCounts] = load_tables,
    ):
        self._lake = lake
        self._name = name
        self._load = load_fn
        self._journal = Journal(lake.spark, lake.state_folder(name))

    def run(self, started_at: datetime) -> RunReport:
        """Load files that landed after the watermark and up to ``started_at``. Errors are returned in the report."""
        started_at = to_utc(started_at)
        counts, checkpoint = LoadCounts(), None
        try:
            checkpoint = self.progress()
            pending_until = checkpoint.pending_until
            if pending_until:
                counts, checkpoint = self._finish(checkpoint)
            if started_at > (pending_until or checkpoint.watermark):
                new_counts, checkpoint = self._finish(
                    self._store(replace(checkpoint, pending_until=started_at))
                )
                counts += new_counts
        except Exception as error:
            log.exception("The load of %s failed", started_at)
            return RunReport(counts, checkpoint and checkpoint.watermark, error)
        return RunReport(counts, checkpoint.watermark)

    def progress(self) -> LoadCheckpoint:
        """Return the stored checkpoint, or one at the Unix epoch if none exists. Raise if it is unreadable."""
        version, state = self._journal.read()
        if not state:
            return LoadCheckpoint()
        try:
            watermark, scanned_until = (
                datetime.fromisoformat(state[name])
                for name in ("watermark", "scanned_until")
            )
            pending_until = state["pending_until"] and datetime.fromisoformat(
                state["pending_until"]
            )
        except (KeyError, TypeError, ValueError) as error:
            raise UnreadableStateError(
                f"Version {version} of {self._name} holds no watermark"
            ) from error
        return LoadCheckpoint(version, watermark, scanned_until, pending_until)

    def _finish(self, checkpoint: LoadCheckpoint) -> tuple[LoadCounts, LoadCheckpoint]:
        interval_end = checkpoint.pending_until
        lines = self._lake.raw.read_landed(checkpoint.watermark, interval_end)
        counts = self._load(
            self._lake,
            lines,
            LoadContext(
                interval_end,
                Batch(self._name, checkpoint.version),
                checkpoint.scanned_until,
            ),
        )
        # A batch with no valid lines suggests a bug in the validation rules, so hold the watermark and retry it next run.
        watermark = interval_end if counts.valid_count else checkpoint.watermark
        return counts, self._store(
            LoadCheckpoint(
                checkpoint.version,
                watermark,
                max(interval_end, checkpoint.scanned_until),
            )
        )

    def _store(self, checkpoint: LoadCheckpoint) -> LoadCheckpoint:
        state = {
            "watermark": checkpoint.watermark.isoformat(),
            "scanned_until": checkpoint.scanned_until.isoformat(),
            "pending_until": checkpoint.pending_until
            and checkpoint.pending_until.isoformat(),
        }
        self._journal.write(checkpoint.version + 1, state)
        return replace(checkpoint, version=checkpoint.version + 1)
