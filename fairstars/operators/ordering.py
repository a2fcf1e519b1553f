"""Top-k, global row numbers and running totals that never sort a whole table, or a whole group, in one task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from fairstars.functions.numbers import integer_array
from fairstars.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# Largest top-k result that is merged in a single task. Larger limits use a distributed sort.
MAX_TAKE_ORDERED_ROWS = 100_000


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows under a total order, sorted and with a 1-based ``position``."""
    if limit < 0:
        raise ValueError(f"the number of results must not be negative, got {limit}")
    if limit > MAX_TAKE_ORDERED_ROWS:
        top_k = number_rows(df, order_by).filter(col("position") <= limit)
    else:
        # With a single partition, monotonically_increasing_id() is consecutive from 0.
        top_k = df.orderBy(*order_by).limit(limit).coalesce(1)
        top_k = top_k.withColumn("position", monotonically_increasing_id() + 1)
    return top_k.withColumn("position", col("position").cast("int"))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark applies the limit before the
    shuffle too, so even a hot group sends only ``limit`` rows per input partition to the task that ranks it.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Sort the rows by a total order and add a 1-based global row number.

    Each partition of a distributed sort is numbered locally, then offset by the row counts of the preceding
    partitions. Only one summary row per partition is collected. The sort is checkpointed because its range boundaries
    are sampled and could change on recomputation.
    """
    id_cols = {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
    ordered = checkpoint(df.orderBy(*order_by).withColumns(id_cols))
    offsets, cumulative_rows = {}, 0
    for partition_id, n_rows, max_row_id in sorted(
        ordered.groupBy("_block").agg(count("*"), F.max("_serial")).collect()
    ):
        cumulative_rows += n_rows
        offsets[partition_id] = cumulative_rows - max_row_id
    offset = integer_array(
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    )[col("_block")]
    return ordered.select(*df.columns, (col("_serial") + offset).alias(output_col))


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amounts: dict[str, Column],
) -> DataFrame:
    """Add a column per entry in ``amounts`` with its sum over the group's preceding rows, or 0 for the first row.

    ``order_by`` must be a total order within each group, and group keys must not be null. Rows are range-partitioned
    evenly, so a hot group spans many partitions. Only a partition's last group can continue into later partitions,
    which limits the offsets table to two rows per partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    last_groups = (
        partitioned.groupBy("_block")
        .agg(F.max(struct(*group_cols)).alias("last"))
        .select("last.*")
    )
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.join(broadcast(last_groups), list(group_cols), "left_semi")
        .groupBy(*group_cols, "_block")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *group_cols,
            "_block",
            *[
                F.sum(name).over(preceding_partitions).alias(f"_carried_{name}")
                for name in amounts
            ],
        )
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        (
            zeroifnull(F.sum(amount).over(preceding_rows))
            + zeroifnull(f"_carried_{name}")
        ).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned.join(broadcast(offsets), [*group_cols, "_block"], "left").select(
        *df.columns, *prefix_sums
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the value of ``input_col`` in the group's previous row, or null for the first row.

    ``order_by`` must be a total order. Uses a self-join on the global row number to avoid shuffling a whole group
    into one partition.
    """
    numbered = number_rows(df, [*group_cols, *order_by], "_number")
    lagged = numbered.select(
        *group_cols,
        (col("_number") + 1).alias("_number"),
        col(input_col).alias(output_col),
    )
    return numbered.join(lagged, [*group_cols, "_number"], "left").select(
        *df.columns, output_col
    )


def split_by_range(df: DataFrame, key: Column, n_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``n_splits`` ascending, equal-width ranges of a non-null integer key, such as arrival time.

    Every row belongs to exactly one split, and the boundaries are deterministic.
    """
    if n_splits < 1:
        raise ValueError(f"the number of slices must be at least 1, got {n_splits}")
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return [df]
    bounds = [
        min_key + (max_key - min_key) * i // n_splits for i in range(1, n_splits + 1)
    ]
    return [
        df.filter(key <= bounds[0]),
        *[df.filter((key > low) & (key <= high)) for low, high in pairwise(bounds)],
    ]
