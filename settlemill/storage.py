"""Utilities for the cluster's shared file system and for intermediate tables that survive executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="settlemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def get_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options that roughly halve the size of fixed-width records; empty if the session sets a codec."""
    if spark.conf.get(CODEC_SETTING, None):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class FileSystem:
    """Thread-safe wrapper for a path's Hadoop file system, configured like Spark's own readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._handle = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._handle.exists(self._path(path))

    def visible_names(self, folder: str) -> Iterator[str]:
        """Yield the names in a folder, if it exists, skipping hidden entries such as Spark's markers and staging folders."""
        if self.exists(folder):
            entries = self._handle.listStatusIterator(self._path(folder))
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._handle.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        self._handle.mkdirs(self._path(path))

    def make_file(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._handle.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. ``target`` must not exist, but its parent folder must."""
        if not self._handle.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def private_folder(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a temporary folder deleted on application exit; return its path and a callback to delete it earlier."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        hadoop_path = self._path(folder)
        self._handle.mkdirs(hadoop_path)
        self._handle.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._handle.delete(hadoop_path, True)
            self._handle.cancelDeleteOnExit(hadoop_path)

        return folder, cleanup


def exists(spark: SparkSession, path: str) -> bool:
    """Convenience wrapper for ``FileSystem.exists``."""
    return FileSystem(spark, path).exists(path)


def visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Convenience wrapper for ``FileSystem.visible_names``."""
    return FileSystem(spark, folder).visible_names(folder)


def qualified(spark: SparkSession, path: str) -> str:
    """Convenience wrapper for ``FileSystem.qualified``."""
    return FileSystem(spark, path).qualified(path)


def has_unicode_names(spark: SparkSession) -> bool:
    """Return whether the JVM encodes local file names as UTF-8, which depends on its startup locale."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"


def get_mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local OS path, or None if the file system is only accessible through Hadoop."""
    scheme, _, local_path = qualified(spark, path).partition(":")
    return Path(local_path) if scheme == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Convenience wrapper for ``FileSystem.make_folder``."""
    FileSystem(spark, path).make_folder(path)


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its qualified path. Raises if it already contains non-hidden entries."""
    if any(visible_names(spark, path)):
        raise FileExistsError(f"{path} is not empty")
    make_folder(spark, path)
    return qualified(spark, path)


class Scratch:
    """A temporary folder for intermediate tables.

    Materializing a result here truncates its lineage, avoids recomputing it for each consumer, survives executor
    loss, and gives Spark accurate size statistics, so it is broadcast only if it is small. The folder is created
    on first use and deleted when the ``with`` block exits. Without one, it is deleted when the enclosing
    ``scratch_scope`` exits, or else on application exit. It is created under the shared folder by default; if files
    will be moved out of it, pass their destination folder as ``hidden_in`` to use a hidden subfolder there.
    """

    def __init__(self, spark: SparkSession, hidden_in: str | None = None):
        self._spark = spark
        self._hidden_in = hidden_in
        self._scope = _SCOPE.get()
        self._opening = threading.Lock()
        self._folder = None

    def __enter__(self) -> "Scratch":
        self._scope = None
        self._open()
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove()

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._open()}/{uuid.uuid4().hex}"

    def keep(
        self, rows: DataFrame, *partition_by: str, compact: bool = False
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back. Set ``compact`` to better compress large text data."""
        path = self.new_path()
        options = get_compression_options(self._spark) if compact else {}
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _open(self) -> str:
        with self._opening:
            if self._folder is None:
                prefix = (
                    f"{self._hidden_in}/_"
                    if self._hidden_in
                    else f"{get_shared_folder(self._spark)}/"
                )
                self._folder, self._remove = FileSystem(
                    self._spark, prefix
                ).private_folder(f"{prefix}scratch-")
                if self._scope:
                    self._scope.callback(self._remove)
        return self._folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``Scratch.keep``, leaving the result available for the caller to reuse."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch space allocated in the block when it exits. Results must be written before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def get_or_create_table(
    spark: SparkSession, folder: str, name: str, make: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name`` from ``folder``, building it with ``make`` only if no earlier run has committed it.

    The table is written to a hidden staging path and then renamed, so the file system must support atomic renames.
    """
    fs = FileSystem(spark, folder)
    path = f"{folder}/{name}"
    if not fs.exists(path):
        with scratch_scope(), Scratch(spark, hidden_in=folder) as scratch:
            staging_path = scratch.new_path()
            make().write.parquet(staging_path)
            fs.move(staging_path, path)
    return spark.read.parquet(path)
