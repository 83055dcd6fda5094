"""Write text files with caller-specified names, which Spark's built-in writers do not support.

Spark partitions and sorts the lines, spilling as needed, and streams each file through a single writer. On a mounted
file system, tasks write the files directly; elsewhere, Spark writes them and they are then renamed. Either way, a
file only appears under its final name once complete, so task retries and readers watching the directory never see
a partial file.
"""

import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from settlemill import storage
from settlemill.functions.sql import with_columns
from settlemill.shipping import pickle_module_by_value
from settlemill.sources.files import escape_file_name

pickle_module_by_value(__name__)

_MAX_CONCURRENT_CALLS = 32
_CONTENT_EXPR = r"cast(concat(text, '\n') AS binary) AS content"

# Characters that are percent-encoded in partition directory names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_named_files(lines_df: DataFrame, folder: str) -> None:
    """Write the ``text`` column of ``lines_df`` to one UTF-8 file per ``name``, ordered by ``line_no``.

    Existing files are not overwritten.
    """
    spark = lines_df.sparkSession
    files = with_columns(lines_df, path=escape_file_name(spark, "name")).repartition(
        "path"
    )
    files = files.sortWithinPartitions("path", "line_no").select("path", "text")

    storage.make_folder(spark, folder)
    if mounted_path := storage.get_mounted_path(spark, folder):
        content_df = files.selectExpr("path", _CONTENT_EXPR)
        content_df.mapInArrow(
            partial(_write_files, mounted_path), "path string"
        ).write.format("noop").save(mode="append")
    else:
        _write_and_rename(files, folder)


def write_new_partitions(
    lines_df: DataFrame, folder: Path, column: str, name: str
) -> DataFrame:
    """Create the missing ``column`` partitions in a mounted directory, writing each one's ``text`` to file ``name``.

    Rows for each value must be contiguous and sorted. Returns the partition values written. This bypasses Spark's
    writer, which, without Hadoop's native library, spawns three processes per partition just to set permissions.
    """
    content_df = lines_df.selectExpr(f"{column} AS path", _CONTENT_EXPR)
    written_df = content_df.mapInArrow(
        partial(_write_partitions, folder, column, name), "path string"
    )
    return storage.materialize(written_df).toDF(column)


def write_empty_files(names_df: DataFrame, folder: str) -> None:
    """Create an empty file for each ``name`` that does not already exist in ``folder``."""
    spark = names_df.sparkSession
    file_system = storage.FileSystem(spark, folder)
    file_system.make_folder(folder)
    paths = (
        f"{folder}/{name}"
        for (name,) in names_df.selectExpr(
            escape_file_name(spark, "name")
        ).toLocalIterator()
    )
    _for_each_concurrently(file_system.make_file, paths)


def _write_and_rename(files: DataFrame, folder: str) -> None:
    """Write files to a temporary directory, then rename them into ``folder``.

    Like any Spark commit, this takes one rename per file and moves no rows.
    """
    file_system = storage.FileSystem(files.sparkSession, folder)
    with storage.Scratch(files.sparkSession, hidden_in=folder) as scratch:
        temp_dir = scratch.new_path()
        files.write.partitionBy("path").option("maxRecordsPerFile", 0).text(temp_dir)

        def rename_part_file(partition: str) -> None:
            (part_file,) = file_system.visible_names(f"{temp_dir}/{partition}")
            target = f"{folder}/{unquote(partition.removeprefix('path='))}"
            if not file_system.exists(target):
                file_system.move(f"{temp_dir}/{partition}/{part_file}", target)

        _for_each_concurrently(rename_part_file, file_system.visible_names(temp_dir))


def _for_each_concurrently(func: Callable[[str], None], names: Iterable[str]) -> None:
    """Apply ``func`` to each name in a thread pool, since remote file system calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        for batch in itertools.batched(names, 100 * _MAX_CONCURRENT_CALLS):
            list(pool.map(func, batch))


def _write_files(
    folder: Path, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, chunks in itertools.groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        target = folder / path
        temp_path = folder / f".{uuid.uuid4().hex}"
        if not target.exists():
            with temp_path.open("wb") as file:
                file.writelines(content for _, content in chunks)
            temp_path.rename(target)
            yield pa.record_batch({"path": [path]})


def _write_partitions(
    folder: Path, column: str, name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for value, chunks in itertools.groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        escaped = _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
        target = folder / f"{column}={escaped}"
        temp_dir = folder / f".{uuid.uuid4().hex}"
        if not target.exists():
            temp_dir.mkdir(parents=True)
            with (temp_dir / name).open("wb") as file:
                file.writelines(content for _, content in chunks)
            temp_dir.rename(target)
            yield pa.record_batch({"path": [value]})


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(path, content)`` for each group of consecutive lines with the same path within a batch."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        ends = paths.run_ends.to_pylist()
        for path, start, end in zip(
            paths.values.to_pylist(), [0, *ends], ends, strict=False
        ):
            yield path, b"".join(batch["content"][start:end].to_pylist())
