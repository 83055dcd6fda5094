"""Helpers for tasks to write and memory-map binary files in a directory shared by all executors.

Paths must be absolute and include a file system scheme, as returned by ``storage.qualified``. The file system must
be supported by Arrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyarrow import fs


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and move it to ``path`` on success.

    Readers never see a partial file, so tasks can safely fail or run twice. A failed write deletes the temporary
    file. A killed task leaves it behind, but readers ignore it.
    """
    file_system, resolved_path = _resolve_filesystem(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file = file_system.open_output_stream(temp_path, compression=None)
    try:
        with file:
            yield file
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, resolved_path)


def map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped from a mount or downloaded if the store does not support mapping."""
    file_system, resolved_path = _resolve_filesystem(path)
    with file_system.open_input_file(resolved_path) as file:
        return file.read_buffer()


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays to an Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    with published(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Return the arrays written by ``write_arrays`` as zero-copy views of the mapped file."""
    batch = pa.ipc.open_file(map_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
