"""Append-only Parquet tables written in numbered batches, for restartable jobs.

Each batch is written to a hidden staging directory and then renamed to ``batch=<number>``, so commits are atomic.
Nothing is ever overwritten or deleted. Like Spark's own streaming checkpoints, this requires a file system with atomic
rename and a single writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, row_number
from pyspark.sql.types import StructType

from fairstars.operators.skew import join_salted, apply_bloom_filter
from fairstars.sources.files import list_directory, get_file_system, hadoop_path, rename
from fairstars.sources.tables import empty_table

NUM_BUCKETS = 4096
# Above this many buckets, a lookup skips too few pages to be worthwhile and falls back to a scan.
MAX_LOOKUP_BUCKETS = 512
# Keep Parquet pages small because lookups read whole pages.
PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2048}


class BatchTable:
    """A table of ``batch=<number>`` partitions, also directly readable with ``spark.read.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        **options: int,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.partition_by = list(partition_by)
        self.options = options
        self._files = get_file_system(spark, self.path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = list_directory(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch. This is a no-op if the batch is already committed."""
        target_dir = f"{self.path}/batch={batch_id}"
        if self._files.exists(hadoop_path(self.spark, target_dir)):
            return
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df.write.options(**self.options).partitionBy(self.partition_by).parquet(
            staging_dir
        )
        rename(self.spark, staging_dir, target_dir)

    def append(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next batch and read it back."""
        batch_id = self.next_batch()
        self.commit(batch_id, df)
        return self.read_batch(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        return self.scan(self.batches(before)).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.scan([batch_id]).drop("batch")

    def latest(self) -> DataFrame:
        """Read only the latest batch, for outputs where each run writes a full snapshot."""
        return self.scan(self.batches()[-1:]).drop("batch")

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return empty_table(self.spark, schema)
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key and write cost roughly proportional to batch size.

    Each batch writes only its own rows. They replace earlier rows with the same key or, if ``merge`` maps every
    non-key column to an aggregate function, are aggregated with them. Every ``fan_in``-th batch also compacts the
    batches since the previous compaction, every ``fan_in ** 2``-th does the same one level up, and so on. A read
    therefore opens a logarithmic number of directories.

    Files are sorted by a hash bucket of the first key column, so a lookup skips the pages of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: dict[str, Callable[[str], Column]] | None = None,
        fan_in: int = 8,
    ):
        self.versions = BatchTable(
            spark,
            path,
            f"{schema}, bucket int, changed_in bigint",
            **PARQUET_PAGE_OPTIONS,
        )
        self.columns = self.versions.columns[:-2]
        self.key = list(key)
        self.merge = merge
        self.fan_in = fan_in

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Batch IDs must increase; repeating one is a no-op."""
        committed_ids = self.versions.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]} in {self.versions.path}"
            )
        df = df.select(*self.columns, lit(batch_id).alias("changed_in"))
        if ids_to_compact := sorted(
            {*self._needed(committed_ids)} - {*self._needed([*committed_ids, batch_id])}
        ):
            df = self._merged(
                self.versions.scan(ids_to_compact).select(*df.columns).union(df)
            )
        self.versions.commit(
            batch_id,
            df.withColumn("bucket", self._bucket()).sortWithinPartitions("bucket"),
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows a batch wrote for its upserted keys, excluding keys that it only compacted."""
        return (
            self.versions.read_batch(batch_id)
            .filter(col("changed_in") == batch_id)
            .select(*self.columns)
        )

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``keys`` (values of the first key column and optionally others) and ``where`` filter rows before versions are
        merged. ``where`` must be monotonic: once true for a version of a key, it must be true for all later versions.
        """
        batch_ids = self._needed(self.versions.batches(before))
        df = (
            self.versions.scan(batch_ids)
            if keys is None or not batch_ids
            else self.near(keys, before)
        )
        if where is not None:
            df = df.filter(where)
        if keys is not None and batch_ids:
            # A full key has one row per version, so only a join on a partial key can be skewed.
            if set(keys.columns) == set(self.key):
                df = df.join(keys.distinct(), keys.columns, "left_semi")
            else:
                df = join_salted(df, keys.distinct(), keys.columns, "left_semi")
        return (self._merged(df) if len(batch_ids) > 1 else df).select(*self.columns)

    def near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return all unmerged versions matching ``keys`` on its key columns. May include false positives."""
        df = self.versions.scan(self._needed(self.versions.batches(before)))
        buckets = keys.agg(collect_set(self._bucket())).first()[0]
        if len(buckets) > MAX_LOOKUP_BUCKETS:
            return apply_bloom_filter(
                df, keys.select(*[name for name in self.key if name in keys.columns])
            )
        # Chunk the IN list: with more than ten values, Parquet predicate pushdown uses only their min and max.
        in_lists = [
            ", ".join(map(str, buckets[start : start + 10]))
            for start in range(0, len(buckets), 10)
        ]
        return df.filter(
            " OR ".join(["false", *[f"bucket IN ({values})" for values in in_lists]])
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key[0]), lit(NUM_BUCKETS))

    def _needed(self, batch_ids: list[int]) -> list[int]:
        """Given a prefix of the batch history, return the IDs not compacted into a later batch of that prefix."""
        active_ids = batch_ids[:1]
        index = len(batch_ids) - 1
        stride = 1
        while index > 0:
            while index % (stride * self.fan_in) == 0:
                stride *= self.fan_in
            active_ids.append(batch_ids[index])
            index -= stride
        return active_ids

    def _merged(self, versions: DataFrame) -> DataFrame:
        if self.merge:
            agg_exprs = [
                agg_fn(name).alias(name)
                for name, agg_fn in {**self.merge, "changed_in": F.max}.items()
            ]
            return versions.groupBy(*self.key).agg(*agg_exprs)
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("changed_in"))
        )
        return versions.withColumn("_age", version_rank).filter(col("_age") == 1)
