"""Outputs that later runs replace, published so that any Parquet reader sees current, complete data."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairstars.sources.files import list_directory, get_file_system, hadoop_path, rename
from fairstars.sources.tables import empty_table


class PublishedFolder:
    """A directory whose visible subdirectories (*parts*) are each replaced as a unit.

    New parts are staged under the hidden ``_work/drafts``, so failed writes are never visible. Renaming the staging
    directory to ``_work/ready`` commits it. Further renames move its parts into place, and ``recover`` completes them
    if interrupted. Nothing is deleted: replaced parts are archived in ``_work/history/<part>/<number>``. Requires a
    file system with atomic rename and a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._work = f"{self.path}/_work"
        self._ready = f"{self._work}/ready"

    def parts(self) -> dict[str, str]:
        """Map each committed part's name to its parent directory."""
        return {
            part: folder
            for folder in (self.path, self._ready)
            for part in self._visible(folder)
        }

    def replace(self, parts: Iterable[str], write_fn: Callable[[str], None]) -> None:
        """Replace ``parts`` with the output of ``write_fn(staging_dir)``. Any it does not write become empty."""
        self.recover()
        staging_dir = f"{self._work}/drafts/{uuid.uuid4().hex}"
        write_fn(staging_dir)
        for part in ["", *parts]:
            get_file_system(self.spark, staging_dir).mkdirs(
                hadoop_path(self.spark, f"{staging_dir}/{part}")
            )
        self.commit(staging_dir)
        self.recover()

    def replace_partitions(
        self, df: DataFrame, partition_col: str, values: Iterable[object]
    ) -> None:
        """Overwrite the ``<partition_col>=<value>`` partitions with ``df``. Values must be numbers or dates."""
        self.replace(
            [f"{partition_col}={value}" for value in values],
            df.write.partitionBy(partition_col).parquet,
        )

    def commit(self, staging_dir: str) -> None:
        rename(self.spark, staging_dir, self._ready)

    def recover(self) -> None:
        """Move committed parts to their final location. Only the writer may call this."""
        if "ready" not in list_directory(self.spark, self._work):
            return
        existing_parts = self._visible(self.path)
        for part in self._visible(self._ready):
            if part in existing_parts:
                history_dir = f"{self._work}/history/{part}"
                rename(
                    self.spark,
                    f"{self.path}/{part}",
                    f"{history_dir}/{len(list_directory(self.spark, history_dir))}",
                )
            rename(self.spark, f"{self._ready}/{part}", f"{self.path}/{part}")
        rename(self.spark, self._ready, f"{self._work}/drafts/{uuid.uuid4().hex}")

    def read(self, schema: str, table_name: str = "") -> DataFrame:
        """Read all parts, or only ``table_name`` within them. The result is empty before the first publish."""
        df = empty_table(self.spark, schema)
        parts = self.parts()
        for folder in set(parts.values()):
            paths = [
                f"{folder}/{part}/{table_name}"
                for part in parts
                if parts[part] == folder
            ]
            df = df.unionByName(
                self.spark.read.schema(schema)
                .option("basePath", folder)
                .parquet(*paths)
            )
        return df

    def _visible(self, folder: str) -> list[str]:
        return [
            name
            for name in list_directory(self.spark, folder)
            if not name.startswith(("_", "."))
        ]


class Release(PublishedFolder):
    """A set of related tables, published under ``current/<name>`` and replaced in a single commit."""

    def __init__(self, spark: SparkSession, path: str, **schemas: str):
        super().__init__(spark, path)
        self.schemas = schemas

    def publish(self, **tables: DataFrame) -> None:
        def write_tables(staging_dir: str) -> None:
            for name, schema in self.schemas.items():
                tables[name].to(StructType.fromDDL(schema)).write.parquet(
                    f"{staging_dir}/current/{name}"
                )

        self.replace(["current"], write_tables)

    def table(self, name: str) -> DataFrame:
        return self.read(self.schemas[name], name)
