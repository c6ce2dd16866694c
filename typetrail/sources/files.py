"""File utilities for any file system accessible through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def stream_options(max_files: int | None) -> dict[str, str]:
    """Return file stream options. Sets ``maxFileAge``, as Spark otherwise skips files a week older than the newest."""
    rate_limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return {"recursiveFileLookup": "true", "maxFileAge": "36500d", **rate_limit}


class Folder:
    """A directory that may not exist yet. All file names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching file name in sort order, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. The file must not already exist."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._file_system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def replace(self, name: str, new_name: str) -> None:
        """Rename a file atomically, overwriting any existing target. Readers never see a partial file."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source = self._at(name)
        target = self._at(new_name)
        # Use the raw local file system, as the default one renames the checksum file in a separate step.
        is_local = self._file_system.getUri().getScheme() == "file"
        if not (
            self._file_system.getRawFileSystem() if is_local else self._file_system
        ).rename(source, target):
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(self._file_system.getConf()).rename(
                source, target, rename_options
            )

    def create_folder(self, name: str) -> None:
        if not self._file_system.mkdirs(self._at(name)):
            raise OSError(f"Could not create {name} in {self.path}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the target exists."""
        target = self._at(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._at(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory, which is deleted on success and kept on failure."""
        name = f"_staging/{uuid.uuid4().hex}"
        yield name
        self._file_system.delete(self._at(name), True)

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._at(pattern)) or []

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
