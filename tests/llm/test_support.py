from pathlib import Path

import pytest

from fairstars.llm.support import files
from fairstars.llm.support.steps import SHUFFLE_CLEANUP_SETTING, materialize


def test_materialize_removes_shuffle_files_and_preserves_cleanup_setting(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file.name
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    materialized = materialize(spark.range(1000).repartition(3))
    assert (
        len(materialized.collect()) == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )
    assert not list_shuffle_files() - files_before


def test_file_creation_is_atomic(tmp_path):
    with pytest.raises(ConnectionError), files.create(f"{tmp_path}/new/file") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "new" / "file").exists()

    for _attempt in range(2):
        with files.create(f"file://{tmp_path}/new/file") as stream:
            stream.write(b"whole")
    byte_range = {"file": "new/file", "offset": 1, "length": 3}
    assert list(files.read_ranges(f"file:{tmp_path}", [byte_range])) == [
        (byte_range, b"hol")
    ]
