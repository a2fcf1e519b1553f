"""Test batch tables, keyed tables, published directories and the shared scratch directory."""

from types import SimpleNamespace
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from fairstars.sources import published
from fairstars.sources.published import PublishedFolder
from fairstars.sources.scratch import (
    SHARED_FOLDER_SETTING,
    Steps,
    new_scratch_path,
    get_scratch_root,
)
from fairstars.sources.stored import BatchTable, KeyedTable
from tests.support import (
    Interrupted,
    assert_rows,
    configured,
    list_files,
    make_df,
    measured,
)

SCHEMA = "key string, value int"


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty() and table.latest().columns == ["key", "value"]

    table.commit(3, make_df(spark, [("a", 1)], SCHEMA))
    table.commit(3, make_df(spark, [("b", 2)], SCHEMA))
    failing_df = (
        spark.range(2, numPartitions=2)
        .select(assert_true(col("id") == 0), "id")
        .toDF("key", "value")
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df)
    table.append(make_df(spark, [("c", 3)], SCHEMA))

    assert table.batches() == [3, 4]
    assert_rows(table.read(before=4), [("a", 1)])
    assert_rows(table.latest(), [("c", 3)])
    assert_rows(spark.read.parquet(str(tmp_path)), [("a", 1, 3), ("c", 3, 4)])


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=2)
    expected = {}
    for batch_id, keys in {1: "abc", 2: "a", 4: "bd", 5: "", 9: "a", 10: "e"}.items():
        table.upsert(
            batch_id, make_df(spark, [(key, batch_id) for key in keys], SCHEMA)
        )
        assert_rows(table.read(before=batch_id), expected.items())
        expected.update(dict.fromkeys(keys, batch_id))
        assert_rows(table.read(), expected.items())
        assert_rows(table.changes(batch_id), [(key, batch_id) for key in keys])

    assert [
        table.versions.read_batch(batch_id).count()
        for batch_id in table.versions.batches()
    ] == [3, 1, 3, 0, 3, 1]
    assert_rows(
        table.read(before=3, keys=make_df(spark, [("a",), ("z",)], "key string")),
        [("a", 2)],
    )
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(0, make_df(spark, [], SCHEMA))


def test_compaction_limits_directories_read_and_counts_each_batch_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge={"value": F.sum})
    for batch_id in range(50):
        table.upsert(batch_id, spark.sql(f"SELECT 'a' AS key, {batch_id} AS value"))
    assert_rows(table.read(), [("a", sum(range(50)))])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 8


@pytest.mark.parametrize(
    ("n_keys", "most_read"), [(0, 0), (20, 50_000), (500, 500_000), (5_000, 500_000)]
)
def test_lookup_returns_matching_rows_and_reads_about_one_page_per_key(
    spark, tmp_path, n_keys, most_read
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        0,
        spark.range(500_000, numPartitions=1).selectExpr(
            "string(id) AS key", "id AS value"
        ),
    )
    expected = [(str(i), i) for i in range(n_keys)]
    with measured(spark) as metrics:
        assert_rows(
            table.read(keys=make_df(spark, expected, SCHEMA).select("key")), expected
        )
    assert metrics["read"] <= most_read


def test_intermediate_files_are_deleted_on_context_exit(spark):
    initial_files = list_files(get_scratch_root(spark))
    with Steps() as materialize:
        assert (
            materialize(spark.range(3)).count() == 3
            and list_files(get_scratch_root(spark)) - initial_files
        )
    assert not list_files(get_scratch_root(spark)) - initial_files


@pytest.mark.parametrize("renames", range(6))
def test_replace_partitions_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, renames
):
    output = PublishedFolder(spark, str(tmp_path))
    old_rows = [("a", 1), ("b", 2), ("c", 3)]
    new_rows = [("x", 1)]
    output.replace_partitions(make_df(spark, old_rows, SCHEMA), "value", [1, 2, 3])
    failing_rename = Mock(
        wraps=published.rename, side_effect=[*[DEFAULT] * renames, Interrupted]
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(published, "rename", failing_rename)
        output.replace_partitions(make_df(spark, new_rows, SCHEMA), "value", [1, 2])
    expected = [*new_rows, ("c", 3)] if renames else old_rows
    assert_rows(output.read(SCHEMA), expected)
    output.recover()
    assert_rows(spark.read.parquet(str(tmp_path)), expected)


def test_scratch_path_uses_directory_from_session_config(spark, tmp_path):
    get_scratch_root(spark)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {SHARED_FOLDER_SETTING: tmp_path}):
            assert new_scratch_path(spark, "output").startswith(f"{tmp_path}/output-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_shared_directory_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_scratch_root(session)
