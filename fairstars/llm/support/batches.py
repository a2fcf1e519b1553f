"""Helpers for running Python transformations over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fairstars
from fairstars.llm.support.files import full_uri
from fairstars.sources.files import get_file_system, hadoop_path
from fairstars.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_prepared_contexts = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to executors and skipping empty batches and partitions."""

    def map_non_empty(batches: Batches) -> Batches:
        non_empty = (batch for batch in batches if batch.num_rows)
        first = next(non_empty, None)
        if first is not None:
            yield from func(chain([first], non_empty))
            # The Python worker outlives the task and could otherwise hold memory that other workers need.
            pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_non_empty, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Row-wise variant of ``map_batches`` for record-oriented file formats. ``func`` takes dicts and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def process_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            rows.append(row)
            buffered_bytes += sum(
                16 + len(value) if isinstance(value, (str, bytes, list)) else 16
                for value in row
            )
            if buffered_bytes >= BATCH_BYTES:
                yield to_batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    return map_batches(df, process_partition, schema)


def merge_batches(batches: Batches, target_bytes: int = 8 << 20) -> Batches:
    """Merge consecutive batches into batches of roughly ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes + 64
        if buffered_bytes >= target_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def consecutive_runs(
    batches: Batches, key_cols: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at each key change and yield ``(key, slice)`` pairs. ``key_cols`` must hold non-null integers."""
    for batch in batches:
        keys = np.stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in key_cols], axis=1
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield tuple(keys[start].tolist()), batch[start:stop]


def consecutive_groups(batches: Batches, key_cols: list[str]) -> Batches:
    """Yield one batch per key. Rows must be sorted by ``key_cols``, and each group must fit in memory."""
    for _, runs in groupby(consecutive_runs(batches, key_cols), itemgetter(0)):
        chunks = [chunk for _, chunk in runs]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and set a byte limit for Arrow batches unless one is already configured.

    Text processing needs tens of times the input size in memory, so Spark's default of 10,000 documents per batch is
    too large.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if spark.sparkContext not in _prepared_contexts:
        archive_uri = full_uri(spark, f"{new_scratch_path(spark, 'library')}.zip")
        with closing(
            get_file_system(spark, archive_uri).create(
                hadoop_path(spark, archive_uri), False
            )
        ) as stream:
            stream.write(_zip_library())
        spark.sparkContext.addPyFile(archive_uri)
        _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(fairstars.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
