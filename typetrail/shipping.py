"""Distribute this package to executors for the few steps that run in Python workers."""

import io
import os
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from typetrail.session import is_local, new_scratch_path
from typetrail.sources.files import Folder

_ARCHIVE_NAME = "typetrail-tasks.zip"
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make typetrail importable in Python workers, even on executors where it is not installed."""
    sc = spark.sparkContext
    with _distribution_lock:
        if is_local(spark):
            paths = [
                *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
                str(Path(__file__).parents[1]),
            ]
            sc.environment["PYTHONPATH"] = os.pathsep.join(
                dict.fromkeys(filter(None, paths))
            )
        elif not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            scratch_dir = Folder(spark, new_scratch_path(spark))
            scratch_dir.create_file(_ARCHIVE_NAME, build_package_archive())
            sc.addPyFile(f"{scratch_dir.uri.rstrip('/')}/{_ARCHIVE_NAME}")


def build_package_archive() -> bytes:
    """Build an in-memory zip archive of the package's source files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("typetrail"), "typetrail"):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
