"""Intermediate results, written to the cluster's shared scratch directory so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fairstars.sources.files import get_file_system, hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of checkpoints in progress and the original config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory set by ``spark.checkpoint.dir``, which is optional only in local mode.

    Local sessions fall back to a temporary directory that is deleted on application exit.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="fairstars-")
        get_file_system(spark, scratch_dir).deleteOnExit(
            hadoop_path(spark, scratch_dir)
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a checkpoint is written, instead of waiting for the next JVM GC."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch directory, truncating its lineage."""
    get_scratch_root(frame.sparkSession)
    with _eager_shuffle_cleanup(frame.sparkSession):
        return frame.select("*").checkpoint()


def checkpoint_as_table(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` as Parquet files so that Spark has accurate size statistics.

    A regular checkpoint inherits its plan's size estimate. In a loop that joins a table to its own aggregates, those
    estimates multiply until just computing them stalls the planner. The files are deleted on application exit.
    """
    return Steps()(frame)


class Steps:
    """Materializes DataFrames like ``checkpoint_as_table``. As a context manager, it deletes its tables on exit.

    Use it in loops and micro-batches, which would otherwise accumulate files for the lifetime of the application.
    """

    def __init__(self):
        self._made = []

    def __call__(self, frame: DataFrame) -> DataFrame:
        spark = frame.sparkSession
        path = new_scratch_path(spark, "step")
        with _eager_shuffle_cleanup(spark):
            frame.write.parquet(path)
        fs = get_file_system(spark, path)
        dir_path = hadoop_path(spark, path)
        fs.deleteOnExit(dir_path)
        self._made.append((fs, dir_path))
        return spark.read.schema(frame.schema).parquet(path)

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info) -> None:
        self.free()

    def free(self, keep_last: int = 0) -> None:
        """Delete the materialized tables, except for the ``keep_last`` most recent."""
        while len(self._made) > keep_last:
            fs, dir_path = self._made.pop(0)
            fs.delete(dir_path, True)
            fs.cancelDeleteOnExit(dir_path)
