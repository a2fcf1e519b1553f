"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration, every
node gets a hash priority and merges into the node with the smallest priority in its neighbourhood. This shrinks any
graph by a constant factor in expectation, so even a long chain takes a logarithmic number of iterations, each on less
data than the last. Before each iteration, every task applies path compression to its local edges, which eliminates
most of the later iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from fairstars.operators.skew import join_salted, join_summary
from fairstars.sources.scratch import checkpoint, checkpoint_as_table

# Number of Arrow batches (10,000 edges each by default) that a task processes at once.
BATCHES_PER_CHUNK = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges``, given as two non-null columns of the same type.

    Returns each ``node`` with its ``component``, identified by its smallest node, and the ``component_size``.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        iteration = len(leader_mappings)
        star_edges = checkpoint(_contract_edges_locally(edges, iteration))
        leaders = checkpoint(_choose_leaders(star_edges, iteration))
        leader_mappings.append(leaders.select("node", "leader"))
        edges = checkpoint_as_table(_contract_edges(star_edges, leaders))

    roots = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        with_roots = join_salted(
            mapping, roots.toDF("leader", "root"), ["leader"], "left"
        )
        roots = checkpoint(
            with_roots.select("node", coalesce("root", "leader").alias("leader"))
        )
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_summary(roots, components, ["leader"], "component_size").drop("leader")


def _node_priority(node_col: str, iteration: int) -> Column:
    return xxhash64(lit(iteration), node_col)


def _contract_edges_locally(edges: DataFrame, iteration: int) -> DataFrame:
    """Replace each chunk of edges with one star graph per local component, rooted at its smallest-priority node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[codes] = np.concatenate([table["draw_a"], table["draw_b"]])
            priority_order = np.argsort(priorities)
            a, b = np.split(np.argsort(priority_order)[codes], 2)

            parent = np.arange(len(priority_order))
            while (a != b).any():
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                a, b = parent[a], parent[b]
            nodes = endpoints.dictionary.take(priority_order)
            yield pa.record_batch([nodes, nodes.take(parent)], names=["a", "b"])

    with_priorities = edges.withColumns(
        {
            "draw_a": _node_priority("a", iteration),
            "draw_b": _node_priority("b", iteration),
        }
    )
    return with_priorities.mapInArrow(contract_partition, edges.schema.toNullable())


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    neighbourhoods = (
        edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
        .groupBy("node")
        .agg(
            min_by("neighbour", _node_priority("neighbour", iteration)).alias("first"),
            count("*").alias("degree"),
        )
    )
    leader = when(
        _node_priority("first", iteration) < _node_priority("node", iteration),
        col("first"),
    ).otherwise(col("node"))
    return neighbourhoods.select("node", leader.alias("leader"), "degree")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_summary(
            edges,
            leaders.toDF(endpoint, f"new_{endpoint}", "degree"),
            [endpoint],
            "degree",
        ).drop(endpoint, "degree")
    leader_edges = edges.filter(col("new_a") != col("new_b"))
    return (
        leader_edges.select(least("new_a", "new_b"), greatest("new_a", "new_b"))
        .toDF("a", "b")
        .distinct()
    )
