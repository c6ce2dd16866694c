"""Persistent progress tracking that makes jobs idempotent."""

import json
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from typetrail.sources.files import Folder


class Batch(NamedTuple):
    """The idempotency key of a writer's batch. Sinks skip a batch they have already committed.

    ``writer`` must be a valid file name, and its batch numbers must increase monotonically.
    """

    writer: str
    number: int


class UnreadableStateError(RuntimeError):
    """Raised when saved state exists but cannot be read. Restarting from scratch would load duplicates."""


# Per-process cache of the latest version read from each journal, keyed by path.
_versions_seen: dict[str, int] = {}


class Journal:
    """A small JSON state stored as immutable, versioned files. The latest version is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> tuple[int, dict]:
        """Return the latest version and its state, or ``(0, {})`` if the journal is empty."""
        file_name = self._newest_file()
        if file_name is None:
            return 0, {}
        try:
            state = json.loads(self._folder.read_text(file_name))
            if not state or not isinstance(state, dict):
                raise ValueError("a state must be an object with members")
            version = _versions_seen[self._folder.path] = int(
                file_name.removesuffix(".json")
            )
            return version, state
        except (ValueError, Py4JJavaError) as error:
            raise UnreadableStateError(
                f"Cannot read {self._folder.path}/{file_name}"
            ) from error

    def write(self, version: int, state: dict) -> None:
        """Write a version atomically. Raises ``FileExistsError`` if another writer already committed it."""
        self._folder.create_text(_version_file_name(version), json.dumps(state))

    def _newest_file(self) -> str | None:
        """Find the latest version file. Versions are consecutive, so only a process's first read needs a listing."""
        file_name = None
        version = _versions_seen.get(self._folder.path, 0)
        while version and self._folder.exists(_version_file_name(version)):
            file_name = _version_file_name(version)
            version = version + 1
        return file_name or self._folder.last_match("[0-9]*.json")


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"
