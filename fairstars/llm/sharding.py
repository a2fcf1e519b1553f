"""Assign groups of rows to size-balanced shards using longest-processing-time (LPT) scheduling.

Groups are processed in descending size order, and each is assigned whole to the least-loaded shard (Graham, "Bounds on
multiprocessing timing anomalies", 1969). The maximum shard load is then within a factor of 4/3 of optimal.

Groups of equal size are interchangeable, so the scheduler's min-heap only needs a histogram of group sizes. A corpus of
B bytes has fewer than sqrt(2 B) distinct sizes, which are streamed through a single small task. Numbering the groups
and joining them to the resulting quotas is distributed. The shard loads match those of the sequential algorithm.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
)

from fairstars.llm.support.batches import map_rows
from fairstars.llm.support.steps import materialize
from fairstars.operators.ordering import number_rows
from fairstars.operators.skew import join_summary

QUOTA_SCHEMA = (
    "group_size long, n_groups long, takers array<int>, last_positions array<long>"
)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns of each row, followed by its ``size`` and its 0-based ``shard`` and ``slot``.

    Rows with the same ``group`` key share a shard regardless of group size; a null key is treated as the empty string.
    Sizes that are null or below 1 count as 1. Ties in shard load are broken by shard id, and ties in group size by key
    hash. Slots are ordered by ``keep``, and duplicate rows get distinct slots. With fewer groups than shards, the
    trailing shards stay empty. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"the number of shards must be at least 1, got {n_shards}")
    members = materialize(
        df.select(
            struct(*keep).alias("kept"),
            unhex(sha2(coalesce(group.cast("string"), lit("")), 256)).alias("digest"),
            greatest(size.cast("long"), lit(1)).alias("size"),
        )
    )
    groups = members.groupBy("digest").agg(
        F.sum("size").alias("group_size"), count("*").alias("n_members")
    )
    assigned = materialize(
        join_summary(
            members, _assign_groups_to_shards(groups, n_shards), ["digest"], "n_members"
        ).drop("digest")
    )

    numbered = number_rows(assigned, ["shard", "kept", "size"])
    shard_starts = numbered.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    slot = col("position") - col("first_position")
    return numbered.join(broadcast(shard_starts), "shard").select(
        "kept.*", "size", "shard", slot.alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by ``shard``. Files sorted by name are in slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    def compute_quotas(size_buckets: Iterator[dict]) -> Iterator[tuple]:
        load_heap, n_assigned = [(0, shard) for shard in range(n_shards)], 0
        for bucket in size_buckets:
            quotas = allocate_to_least_loaded(
                load_heap, bucket["group_size"], bucket["n_groups"]
            )
            yield bucket["group_size"], bucket["n_groups"], list(quotas), [
                n_assigned + n for n in accumulate(quotas.values())
            ]
            n_assigned += bucket["n_groups"]

    ranked_groups = number_rows(groups, [desc("group_size"), "digest"])
    histogram = ranked_groups.groupBy("group_size").agg(count("*").alias("n_groups"))
    sorted_histogram = histogram.repartition(1).sortWithinPartitions(desc("group_size"))
    quotas = materialize(map_rows(sorted_histogram, compute_quotas, QUOTA_SCHEMA))
    quota_index = F.size(
        F.filter(
            "last_positions", lambda last_position: last_position < col("position")
        )
    )
    joined = join_summary(ranked_groups, quotas, ["group_size"], "n_groups")
    return materialize(
        joined.select("digest", "n_members", col("takers")[quota_index].alias("shard"))
    )


def allocate_to_least_loaded(
    load_heap: list[tuple[int, int]], group_size: int, n_groups: int
) -> Counter:
    """Assign each of ``n_groups`` equal-sized groups to the least-loaded shard and return the group count per shard.

    ``load_heap`` is a min-heap of (load, shard) and is updated in place. Shards within one ``group_size`` of the minimum
    load receive groups round-robin, so full rounds are assigned in a single step.
    """
    quotas = Counter()
    while n_groups:
        least_loaded = [heapq.heappop(load_heap)]
        next_round_entry = (least_loaded[0][0] + group_size, least_loaded[0][1])
        while (
            load_heap
            and len(least_loaded) < n_groups
            and load_heap[0] < next_round_entry
        ):
            least_loaded.append(heapq.heappop(load_heap))
        n_rounds = n_groups // len(least_loaded)
        if load_heap:
            n_rounds = min(
                n_rounds, max((load_heap[0][0] - least_loaded[-1][0]) // group_size, 1)
            )
        for load, shard in least_loaded:
            heapq.heappush(load_heap, (load + n_rounds * group_size, shard))
            quotas[shard] += n_rounds
        n_groups -= n_rounds * len(least_loaded)
    return quotas
