"""Shared storage: scratch folders, stored intermediate results and small file operations.

Every path is a Hadoop URI, so the same code works on a local disk, HDFS or an object store.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Spark and Hadoop ignore names that start with an underscore or a dot.
_VISIBLE_FILES_GLOB = "[^_.]*"

_temp_dirs: ContextVar[list[str] | None] = ContextVar("temporary_folders", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the session names it."""
    context = spark.sparkContext
    named = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder on shared storage."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hearthcast-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder, grouped by application so it is easy to expire."""
    application = spark.sparkContext.applicationId
    path = (
        f"{get_shared_root(spark)}/hearthcast/{application}/{label}-{uuid.uuid4().hex}"
    )
    if (temporary := _temp_dirs.get()) is not None:
        temporary.append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Remove, on leaving, the new folders that were made inside. Nothing that reads them may be kept."""
    made: list[str] = []
    outer = _temp_dirs.set(made)
    try:
        yield
    finally:
        _temp_dirs.reset(outer)
        for path in made:
            Files(spark).remove_own(path)


def resolve_job_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Where a job keeps its outputs and progress: ``out_dir``, or a fresh shared folder."""
    return out_dir.rstrip("/") if out_dir else new_shared_path(spark, "job")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as Parquet in place of an earlier copy, and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, where losing an executor cannot change them."""
    return write_table(rows, new_shared_path(rows.sparkSession, "rows"))


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``build`` returns in the shared folder, and remove the tables it wrote on the way."""

    @wraps(build)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_shared_path(rows.sparkSession, build.__name__.strip("_"))
        with temporary_folders(rows.sparkSession):
            return write_table(build(rows, *args, **kwargs), path)

    return run


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` at hand for several actions. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Files:
    """File operations on whatever file system a path names."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        location = self._hadoop.Path(path)
        return location.getFileSystem(self._conf), location

    def qualified(self, path: str) -> str:
        """``path`` with its scheme, and made absolute."""
        system, location = self._locate(path)
        return system.makeQualified(location).toString()

    def exists(self, path: str) -> bool:
        system, location = self._locate(path)
        return system.exists(location)

    def is_file(self, path: str) -> bool:
        system, location = self._locate(path)
        return system.exists(location) and system.getFileStatus(location).isFile()

    def size(self, path: str) -> int:
        """Bytes in a file, or in all files under a folder."""
        system, location = self._locate(path)
        return system.getContentSummary(location).getLength()

    def modified_ms(self, path: str) -> int:
        system, location = self._locate(path)
        return system.getFileStatus(location).getModificationTime()

    def _entries(self, path: str, pattern: str) -> Sequence:
        system, location = self._locate(path)
        if not system.exists(location) or system.getFileStatus(location).isFile():
            return []
        return system.listStatus(location, self._hadoop.GlobFilter(pattern))

    def children(self, path: str) -> list[str]:
        """Sorted names of the visible entries of a small folder; none if there is no such folder."""
        return sorted(
            status.getPath().getName()
            for status in self._entries(path, _VISIBLE_FILES_GLOB)
        )

    def count_children(self, path: str, pattern: str = _VISIBLE_FILES_GLOB) -> int:
        """How many entries of a folder match a glob ``pattern``, without fetching their names."""
        return len(self._entries(path, pattern))

    def last_child(self, path: str, pattern: str) -> str | None:
        """The greatest name in a folder that matches a glob ``pattern``, without fetching the others."""
        entries = self._entries(path, pattern)
        if not len(entries):
            return None
        java = self._gateway.jvm.java
        comparable = self._gateway.new_array(java.lang.Object, len(entries))
        java.lang.System.arraycopy(entries, 0, comparable, 0, len(entries))
        return (
            java.util.Collections.max(java.util.Arrays.asList(comparable))
            .getPath()
            .getName()
        )

    def make_folder(self, path: str) -> None:
        system, location = self._locate(path)
        system.mkdirs(location)

    def copy(self, source: str, target: str) -> None:
        if not self._hadoop.FileUtil.copy(
            *self._locate(source), *self._locate(target), False, self._conf
        ):
            raise OSError(f"Could not copy {source} to {target}.")

    def rename(self, source: str, target: str) -> None:
        system, location = self._locate(source)
        if not system.rename(location, self._hadoop.Path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def rename_to_new(self, source: str, target: str) -> None:
        """Give the hidden folder ``source`` a name that nobody has taken. Of two rivals, only one succeeds."""
        if not self.exists(target):
            self.rename(source, target)
            # Hadoop moves a folder into one that has just appeared.
            if not self.exists(f"{target}/{source.rpartition('/')[2]}"):
                return
        raise FileExistsError(f"{target} was written by someone else in the meantime.")

    def replace(self, source: str, target: str) -> None:
        """Rename a file over another, so that a reader gets the one or the other."""
        system, location = self._locate(source)
        place = self._hadoop.Path(target)
        if system.getUri().getScheme() == "file":
            # On a local disk Hadoop would delete the target first. Its checksum file would not fit the new content.
            new, old = (
                Path(system.makeQualified(one).toUri().getPath())
                for one in (location, place)
            )
            for file in (new, old):
                file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
            new.replace(old)
        elif not system.rename(location, place):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(system.getUri(), self._conf).rename(
                location, place, options
            )

    def remove_own(self, path: str) -> None:
        """Remove a file or folder that the caller has itself made, under a name it chose, in this run."""
        system, location = self._locate(path)
        system.delete(location, True)

    def read_bytes(self, path: str) -> bytes:
        system, location = self._locate(path)
        stream = system.open(location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def publish_json(self, path: str, document: Any) -> None:
        """Write beside ``path`` and rename, so that a reader sees the old document or the new, never half of one."""
        parent, separator, name = path.rpartition("/")
        staged = f"{parent}{separator}_{name}.{uuid.uuid4().hex}"
        self.write_json(staged, document)
        self.replace(staged, path)

    def read_published(self, path: str, default: Any = None) -> Any:
        """A published document, or ``default`` if there is none."""
        return self.read_json(path) if self.exists(path) else default

    def write_json(self, path: str, document: Any) -> None:
        system, location = self._locate(path)
        stream = system.create(location, True)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
