"""Jobs that maintain the dashboard's data: the word catalog, player sketches and dashboard document."""

from pyspark.sql import DataFrame

from typetrail.operators.catalog import build_catalog_entries
from typetrail.operators.dashboard import build_dashboard_document
from typetrail.operators.sketches import PLAYER_SKETCHES_SCHEMA, build_player_sketches
from typetrail.sources.day_table import DayPartitionedTable, TableLayout
from typetrail.sources.files import Folder
from typetrail.sources.lake import Lake

DASHBOARD_FILE = "dashboard.json"


def seed_catalog(lake: Lake, packs: DataFrame) -> DataFrame:
    """Append the words in ``packs`` that are missing from the catalog, and return the appended rows."""
    catalog = lake.word_catalog
    return catalog.append(
        build_catalog_entries(packs).join(
            catalog.read().select("id").distinct(), "id", "anti"
        )
    )


def store_player_sketches(lake: Lake, events: DataFrame) -> DayPartitionedTable:
    """Build sketches from the events and append them to the ``player_sketches`` table.

    Sketches merge by set union, so late events can be added at any time and duplicates do not affect the result.
    """
    table = lake.table(
        "player_sketches",
        TableLayout(PLAYER_SKETCHES_SCHEMA, "day_start", ("country",)),
    )
    table.append(build_player_sketches(events))
    return table


def publish_dashboard(
    sessions: DataFrame, attempts: DataFrame, catalog: DataFrame, path: str
) -> DataFrame:
    """Write or refresh ``dashboard.json`` in a folder, and return the document as written.

    The new document replaces the old one only when it is complete, so a failure leaves the old one in place.
    """
    document = build_dashboard_document(sessions, attempts, catalog)
    folder = Folder(sessions.sparkSession, path)
    with folder.staging() as staging:
        document.write.json(f"{folder.path}/{staging}", ignoreNullFields=False)
        (staged_file,) = folder.glob(f"{staging}/part-*")
        folder.replace(staged_file, DASHBOARD_FILE)
    return folder.spark.read.json(f"{folder.path}/{DASHBOARD_FILE}", document.schema)


def refresh_dashboard(lake: Lake, path: str) -> DataFrame:
    """Run ``publish_dashboard`` on the lake's full sessions, attempts and word catalog tables."""
    return publish_dashboard(
        lake.sessions.read(), lake.attempts.read(), lake.word_catalog.read(), path
    )
