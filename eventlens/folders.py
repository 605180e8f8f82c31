"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import is_local

SUCCESS_MARKER = "_SUCCESS"

# Readers rely on the _SUCCESS marker, so writers enable it even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified_path(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def is_finished(self) -> bool:
        """Return whether a Spark write to this folder has completed."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def create(self) -> Folder:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def write_line(self, name: str, line: str) -> None:
        """Write a single-line file atomically by renaming a temporary file."""
        fs, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"could not create {(self / name).path}")

    def move_to(self, target: Folder) -> None:
        """Move this folder to ``target``, which must not already exist."""
        (fs, path), (_, destination) = self._resolve(), target._resolve()
        fs.mkdirs(destination.getParent())
        if target.exists() or not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_modified(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time, raising if the file system ignores the request."""
        fs, path = (self / name)._resolve()
        fs.setTimes(path, epoch_ms, -1)
        if fs.getFileStatus(path).getModificationTime() != epoch_ms:
            raise OSError(
                f"the file system of {self.path} cannot set modification times"
            )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named folder created by this process. Only these folders support deletion."""

    @classmethod
    def inside(cls, parent: Folder, prefix: str) -> OwnedFolder:
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir``. It lasts until the :func:`scratch_scope` around
    the call ends, or else until the application exits."""
    folder = OwnedFolder.inside(Folder(spark, _shared_root(spark)), "eventlens")
    folder.create()
    folder.remove_at_exit()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    To keep a result, write it before the block exits to a folder created outside the block.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so it is computed once and survives
    executor loss. ``folder`` defaults to a new scratch folder."""
    path = ((folder or scratch_folder(rows.sparkSession)) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(
    rows: DataFrame, folder: Folder, file_format: str = "parquet", **options
) -> None:
    """Write ``rows`` idempotently to ``folder``, which must be unique to this write and run.

    On retry, completed output is left unchanged and partial output is overwritten.
    """
    if folder.is_finished():
        # Upstream stateful streaming operators only commit their state if their output is consumed.
        rows.write.format("noop").mode("append").save()
    else:
        rows.write.save(
            folder.path, file_format, "overwrite", **SUCCESS_MARKER_OPTIONS, **options
        )


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = OwnedFolder(
        spark, Path(tempfile.mkdtemp(prefix="eventlens-")).as_uri()
    )
    temp_folder.remove_at_exit()
    spark.sparkContext.setCheckpointDir(temp_folder.path)
    return spark.sparkContext.getCheckpointDir()
