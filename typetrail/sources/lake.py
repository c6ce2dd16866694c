"""Storage layout of a deployment's data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from typetrail import schemas
from typetrail.session import new_scratch_path, get_checkpoint_dir
from typetrail.sources.day_table import DayPartitionedTable, TableLayout
from typetrail.sources.files import Folder
from typetrail.sources.quarantine_zone import QuarantineZone
from typetrail.sources.raw_zone import RawZone

SESSIONS = TableLayout(schemas.SESSIONS_SCHEMA, "game_over_timestamp", ("session_id",))
ATTEMPTS = TableLayout(
    schemas.ATTEMPTS_SCHEMA, "timestamp", ("session_id", "was_correct")
)
FLAT_EVENTS = TableLayout(
    schemas.FLAT_EVENTS_SCHEMA, "timestamp", ("session_id", "event_type")
)
EVENT_LOG = TableLayout(
    schemas.EVENT_LOG_SCHEMA, "timestamp", ("session_id", "event_type")
)
WORD_CATALOG = TableLayout(schemas.WORD_CATALOG_SCHEMA, cluster_by=("lang", "word"))
RECEIPTS = TableLayout(schemas.RECEIPTS_SCHEMA, "arrival_ts", ("upload_id",))
REJECTED_UPLOADS = TableLayout(
    schemas.UPLOADS_SCHEMA | {"status": "string"}, "arrival_ts", ("upload_id",)
)


@dataclass(frozen=True)
class Lake:
    """A data lake root containing ``raw/``, ``quarantine/``, ``tables/`` and per-job ``state/``.

    On a cluster without ``spark.checkpoint.dir``, intermediate results are written to ``scratch/``.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        get_checkpoint_dir(self.spark, default=f"{self.root}/scratch")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage for trial runs of a job."""
        return cls(spark, new_scratch_path(spark))

    @property
    def raw(self) -> RawZone:
        return RawZone(self.spark, f"{self.root}/raw")

    @property
    def quarantine(self) -> QuarantineZone:
        return QuarantineZone(self.spark, f"{self.root}/quarantine")

    @property
    def sessions(self) -> DayPartitionedTable:
        return self.table("sessions", SESSIONS)

    @property
    def attempts(self) -> DayPartitionedTable:
        return self.table("attempts", ATTEMPTS)

    @property
    def flat_events(self) -> DayPartitionedTable:
        return self.table("events", FLAT_EVENTS)

    @property
    def word_catalog(self) -> DayPartitionedTable:
        return self.table("word_catalog", WORD_CATALOG)

    @property
    def receipts(self) -> DayPartitionedTable:
        return self.table("receipts", RECEIPTS)

    @property
    def refused_uploads(self) -> DayPartitionedTable:
        return self.table("refused_uploads", REJECTED_UPLOADS)

    def table(self, name: str, layout: TableLayout) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.root}/tables/{name}", layout)

    def state_folder(self, job_name: str) -> str:
        return f"{self.root}/state/{job_name}"

    def curated_tables(self) -> list[DayPartitionedTable]:
        return [
            self.sessions,
            self.attempts,
            self.flat_events,
            self.word_catalog,
            self.receipts,
            self.refused_uploads,
        ]

    def create_views(self) -> None:
        """Register the current snapshot of each curated table as a temporary view of the same name."""
        for table in self.curated_tables():
            table.read().createOrReplaceTempView(table.path.rpartition("/")[2])

    def unused_folders(self) -> list[str]:
        """Return ``DayPartitionedTable.unused_folders`` for all tables, including those written by streams."""
        table_names = Folder(self.spark, f"{self.root}/tables").glob("*")
        return [
            folder
            for name in table_names
            for folder in self.table(name, TableLayout({})).unused_folders()
        ]
