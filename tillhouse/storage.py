"""Paths and scratch directories on the cluster's shared file system."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local

# Cleanup stack of the innermost ``short_lived_results`` block.
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class SharedPath:
    """A path on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory or a missing file."""
        return (
            self._files.getFileStatus(self._path).getLen()
            if self._files.isFile(self._path)
            else None
        )

    def children(self) -> Iterator[str]:
        """Return the names of this directory's immediate children."""
        entries = self._files.listStatus(self._path)
        return (entry.getPath().getName() for entry in entries)

    def file_sizes(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size in bytes of each file in this directory."""
        pending_dirs = [("", self._path)]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in self._files.listStatus(directory):
                path = entry.getPath()
                if entry.isDirectory():
                    pending_dirs.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), entry.getLen()

    def modified_at(self) -> datetime:
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._path).getModificationTime() / 1000, UTC
        )

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as file:
            return bytes(file.readAllBytes())

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it is missing."""
        return self.read_bytes().decode() if self.file_size() else ""

    def move_to(self, path: str) -> None:
        """Move a file written by this run to its final path, which must not already exist."""
        target = self._make_path(path)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self.uri()} to {path}")

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path)) as file:
            file.write(text.encode())


class ScratchDirectory(SharedPath):
    """A new, empty directory on shared storage.

    It is deleted at the end of its ``with`` block, or otherwise when the application exits.
    A directory created under ``lasting_parent`` is not deleted on application exit.
    """

    def __init__(self, spark: SparkSession, lasting_parent: str | None = None) -> None:
        self.name = f"tillhouse-{uuid.uuid4().hex}"
        super().__init__(
            spark, f"{lasting_parent or get_checkpoint_dir(spark)}/{self.name}"
        )
        self._files.mkdirs(self._path)
        if not lasting_parent:
            self._files.deleteOnExit(self._path)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage. Unlike a cache, the result survives executor loss."""
        path = f"{self.uri()}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may do without the setting.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage so that it can be read after its job returns.

    The data is kept until the enclosing ``short_lived_results`` block ends, or else until the application exits.
    """
    scratch = ScratchDirectory(df.sparkSession)
    if cleanup := _cleanup.get():
        cleanup.push(scratch)
    return scratch.store(df)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete all that ``materialize`` wrote in this block. Write any results to keep before it ends."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
