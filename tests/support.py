"""Shared test helpers for building DataFrames, comparing rows and querying test data with DuckDB."""

import math
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairstars.sources.published import PublishedFolder
from fairstars.sources.stored import BatchTable
from fairstars.sources.tables import REVIEW_SCHEMA, SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str = REVIEW_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{input_dir}/{name}.parquet')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return non_float_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing floats to nine significant digits."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, input_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that ``df`` matches the schema and rows DuckDB returns for ``sql`` over the same tables."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {expected.columns} {types}"
        rows = expected.fetchall()
    assert rows or may_be_empty, "the tables give this query nothing to return"
    assert_rows(df, rows)


class Interrupted(Exception):
    pass


@contextmanager
def interrupted_at(table: BatchTable | PublishedFolder):
    """Make every commit to ``table`` fail, simulating a job interrupted just before the write."""
    with mock.patch.object(table, "commit", side_effect=Interrupted):
        yield


def list_files(directory) -> set[Path]:
    return {
        path
        for path in Path(str(directory).removeprefix("file:")).rglob("*")
        if path.is_file()
    }


@contextmanager
def measured(spark: SparkSession):
    """Yield a counter that is populated on exit with the number of ``jobs`` and the rows ``read`` and ``shuffled``.

    ``widest`` is the maximum number of tasks in a single stage.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForGroup(job_group)
    ]
    metrics["jobs"] = len(jobs)
    # Long sessions evict stages from the status store, skipped stages first. Those did no work,
    # but all other stages must still be present.
    status_store = sc._jsc.sc().statusStore()
    retained_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    stages = {
        stage_id: status_store.lastStageAttempt(stage_id) for stage_id in retained_ids
    }
    completed_ids = {
        stage_id
        for stage_id, stage in stages.items()
        if stage.status().name() == "COMPLETE"
    }
    assert all(
        len(completed_ids & {*job.stageIds})
        >= status_store.job(job.jobId).numCompletedStages()
        for job in jobs
    )
    for stage in stages.values():
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics["widest"] = max(metrics["widest"], stage.numCompleteTasks())
