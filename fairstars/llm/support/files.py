"""Write binary files to shared storage from tasks and read them back by byte range.

Spark's built-in writers cannot produce custom binary formats, so tasks access storage through Arrow, which supports
mounted directories, HDFS and the common object stores. A file gets its final name only once it is complete. Each job
also writes a Parquet manifest of its files through Spark, and readers always use that instead of a directory listing.
"""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from fairstars.sources.files import get_file_system, hadoop_path

# A file name relative to the job's output directory, and a byte range within that file.
LOCATION_SCHEMA = "file string, offset long, length long"


def full_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does, returning a fully qualified URI that is unambiguous on every node."""
    return (
        get_file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()
    )


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the full URI of an output directory, which must be missing or empty to avoid overwriting earlier output."""
    filesystem = get_file_system(spark, path)
    directory = hadoop_path(spark, path)
    if (
        filesystem.exists(directory)
        and filesystem.listStatusIterator(directory).hasNext()
    ):
        raise FileExistsError(f"{path} is not empty")
    return full_uri(spark, path)


def task_file(directory: str, extension: str) -> str:
    """Return a file name unique to the current task and stable across retries. Names sort in partition order."""
    return f"{directory}/{TaskContext.get().partitionId():010d}.{extension}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri)


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a hidden temporary file, which is renamed to ``uri`` if the block succeeds."""
    filesystem, path = _resolve_filesystem(uri)
    directory = posixpath.dirname(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_ranges(
    directory: str, locations: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each location with its bytes. Consecutive locations in the same file share a file handle."""
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        with open_file(f"{directory}/{file_name}") as file:
            for location in file_locations:
                yield location, file.read_at(location["length"], location["offset"])
