"""Approximate nearest neighbour search by cosine similarity, repeated until a target recall is reached.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002). Vectors are sorted by their
random-hyperplane signatures, which places similar vectors close together, and split into equal-sized blocks that are
searched exhaustively. Several independent sort orders recover neighbours separated by a block boundary. Blocks are
assigned by position, so unlike hash buckets they stay small however many vectors are identical.

With a fixed search budget, recall drops as the table grows. Recall is therefore measured against the exact neighbours
of a sample of vectors, and more sort orders with larger blocks are added until it meets the target.
"""

from collections.abc import Iterator
from itertools import count as count_from
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    floor,
    least,
    lit,
    pandas_udf,
    posexplode,
    size,
    xxhash64,
)

from fairstars.operators.ordering import number_rows, top_per_group
from fairstars.settings import shuffle_partitions
from fairstars.sources.scratch import checkpoint_as_table
from fairstars.sources.tables import empty_table

NUM_HYPERPLANES = 48
SORT_ORDERS_PER_PASS = 12
MAX_BLOCK_SIZE = 2048
RECALL_SAMPLE_SIZE = 500
NEIGHBOUR_SCHEMA = "id string, neighbour_id string, similarity double"


class NeighbourSearchResult(NamedTuple):
    """Rows of ``id``, ``neighbour_id``, exact cosine ``similarity`` and rank (``position``), with measured recall."""

    rows: DataFrame
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    min_recall: float = 0.95,
    block_size: int = 256,
    seed: int = 0,
) -> NeighbourSearchResult:
    """Find ``k`` distinct approximate nearest neighbours for each row of ``id`` and unit-length ``vector``.

    If there are fewer than ``k`` other vectors, all of them are returned. Recall is at least ``min_recall``, as
    measured on ``RECALL_SAMPLE_SIZE`` vectors sampled by hash.
    """
    if not 0 <= min_recall < 1:
        raise ValueError(f"the recall must be at least 0 and below 1, got {min_recall}")
    n_vectors, n_dims = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    neighbours = empty_table(vectors.sparkSession, f"{NEIGHBOUR_SCHEMA}, position int")
    if n_vectors < 2:
        return NeighbourSearchResult(neighbours, 1.0)
    exact_thresholds = checkpoint_as_table(_exact_similarity_thresholds(vectors, k))
    for pass_index in count_from():
        pass_block_size = max(min(block_size << pass_index, MAX_BLOCK_SIZE), k + 1)
        # A candidate can only enter the top k if it is at least as similar as the current k-th neighbour.
        lower_bounds = neighbours.where(col("position") == k).select(
            "id", col("similarity").alias("floor")
        )
        candidates = _search_sorted_blocks(
            vectors,
            lower_bounds,
            k,
            pass_block_size,
            n_vectors,
            n_dims,
            [seed, pass_index],
        )
        deduplicated = (
            neighbours.drop("position")
            .union(candidates)
            .repartition("id")
            .groupBy("id", "neighbour_id")
        )
        deduplicated = deduplicated.agg(F.max("similarity").alias("similarity"))
        neighbours = checkpoint_as_table(
            top_per_group(deduplicated, ["id"], [desc("similarity"), "neighbour_id"], k)
        )
        is_true_neighbour = col("similarity") >= col("bar") - 1e-12
        recall = (
            neighbours.join(broadcast(exact_thresholds), "id")
            .agg(avg(is_true_neighbour.cast("int")))
            .first()[0]
        )
        if recall >= min_recall:
            return NeighbourSearchResult(neighbours, recall)


def _exact_similarity_thresholds(vectors: DataFrame, k: int) -> DataFrame:
    """Compute ``bar``, the lowest similarity among each sampled vector's true top ``k`` neighbours, by brute force."""
    sample_ids, sample_vectors = map(
        np.array,
        zip(
            *vectors.select("id", "vector")
            .orderBy(xxhash64("id"))
            .take(RECALL_SAMPLE_SIZE)
        ),
    )

    def compute_local_top_k(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_k = np.full((len(sample_vectors), k), -np.inf)
        for batch in batches:
            similarities = np.clip(sample_vectors @ np.stack(batch["vector"]).T, -1, 1)
            self_idx = pd.Index(batch["id"]).get_indexer(sample_ids)
            similarities[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
            top_k = np.partition(np.hstack([top_k, similarities]), -k, axis=1)[:, -k:]
        yield pd.DataFrame({"id": sample_ids.repeat(k), "similarity": top_k.ravel()})

    local_top_k = vectors.mapInPandas(
        compute_local_top_k, "id string, similarity double"
    ).where(col("similarity") >= -1)
    return (
        top_per_group(local_top_k, ["id"], [desc("similarity")], k)
        .groupBy("id")
        .agg(F.min("similarity").alias("bar"))
    )


def _search_sorted_blocks(
    vectors: DataFrame,
    lower_bounds: DataFrame,
    k: int,
    block_size: int,
    n_vectors: int,
    n_dims: int,
    seed: list[int],
) -> DataFrame:
    n_orders = SORT_ORDERS_PER_PASS
    hyperplanes = np.random.default_rng(seed).normal(
        size=(n_dims, n_orders * NUM_HYPERPLANES)
    )
    bit_values = 1 << np.arange(NUM_HYPERPLANES)

    @pandas_udf("array<bigint>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        sign_bits = (np.stack(batch) @ hyperplanes > 0).reshape(
            len(batch), n_orders, -1
        )
        return pd.Series(list(sign_bits @ bit_values))

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        ids = block["id"].to_numpy()
        points = np.stack(block["vector"])
        similarities = np.clip(points @ points.T, -1, 1)
        np.fill_diagonal(similarities, -np.inf)
        n_neighbours = min(k, len(ids) - 1)
        rows = np.repeat(np.arange(len(ids)), n_neighbours)
        columns = np.argpartition(-similarities, n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        meets_bound = (
            similarities[rows, columns] >= block["floor"].fillna(-1).to_numpy()[rows]
        )
        rows = rows[meets_bound]
        columns = columns[meets_bound]
        return pd.DataFrame(
            {
                "id": ids[rows],
                "neighbour_id": ids[columns],
                "similarity": similarities[rows, columns],
            }
        )

    keyed = vectors.select(
        "id", "vector", posexplode(compute_signatures("vector")).alias("order", "key")
    )
    # Assign the remaining rows at the end of each sort order to its last full block.
    block_id = least(
        floor((col("position") - 1) % n_vectors / block_size),
        lit(max(n_vectors // block_size - 1, 0)),
    )
    # Break ties between identical signatures on one coordinate, using a different one for each sort order.
    tiebreaker = col("vector")[col("order") % n_dims]
    # Sort without the vectors and join them back afterwards, which keeps them out of the sort's shuffle.
    ordered = number_rows(
        keyed.select("order", "key", tiebreaker.alias("axis"), "id"),
        ["order", "key", "axis", "id"],
    )
    points = vectors.select("id", "vector").join(lower_bounds, "id", "left")
    blocks = ordered.select("order", block_id.alias("block"), "position", "id").join(
        points, "id"
    )
    blocks = blocks.repartition(shuffle_partitions(blocks), "order", "block")
    return blocks.groupBy("order", "block").applyInPandas(
        search_block, NEIGHBOUR_SCHEMA
    )
