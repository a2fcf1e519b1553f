"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

Based on Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search" (2012).

1. Documents with identical shingles are deduplicated into one *set*, so exact duplicates add no comparisons.
2. Sets whose MinHash signatures match in a band share a *bucket*. Large buckets are split into blocks of bounded size,
   and each pair of blocks forms a *tile*, the unit of work. Buckets are never truncated.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once the posterior probability that it
   reaches the threshold falls below the tolerance.
4. Text is joined only to sets that still have a candidate pair. The remaining pairs are verified exactly, and each tile
   emits only per-member link counts and a spanning forest of the links. Candidate pairs are never shuffled.

A pair is counted in its first matching band. Near-duplicates collide in most bands, so buckets with the same minimum
set id are processed as one *group*, and their texts are shuffled a few times instead of once per band.

Counting links requires every tile of a group. Deduplication does not, since sets already known to be in the same class
need not be compared.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fairstars.llm import minhash
from fairstars.llm.support.batches import (
    Batches,
    consecutive_groups,
    map_batches,
    merge_batches,
)
from fairstars.llm.support.expressions import doc_id, sanitize_text
from fairstars.llm.support.steps import materialize
from fairstars.operators.components import connected_components
from fairstars.operators.skew import join_summary
from fairstars.settings import shuffle_partitions
from fairstars.sources.scratch import Steps

# A set with more shingles than this occupies more than one slot in a block.
SHINGLES_PER_SLOT = 2048
PAIR_BATCH_SIZE = 1 << 14
# About this many sets per full block are replicated to its parent, connecting a group's blocks in a binary tree.
REPRESENTATIVES_PER_BLOCK = 32
GROUP_KEY = ["anchor", "n_blocks"]
TILE_KEY = [*GROUP_KEY, "low_block", "high_block"]


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``. A *class* is a connected component of linked documents."""

    docs: DataFrame
    sketches: DataFrame
    sets: DataFrame

    def classes(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``class_id`` (smallest id in its class) and ``n_links`` to other rows."""
        labelled = join_summary(
            self.sketches, self.sets.drop("row"), ["fingerprint"], "n_copies"
        )
        return labelled.select(
            "row.doc_id", col("first_row.doc_id").alias("class_id"), "n_links"
        )

    def survivors(self) -> DataFrame:
        """Return the input row with the smallest id in each class, with all its columns."""
        canonical_sets = self.sets.filter(col("row") == col("first_row"))
        rows = self.docs.select(
            _row_key(), struct("*").alias("columns")
        ).dropDuplicates(["row"])
        return rows.join(canonical_sets, "row", "left_semi").select("columns.*")


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tolerance: float = 1e-7,
    block_size: int = 1024,
) -> NearDuplicates:
    """Link documents whose sets of ``shingle_size``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. The false negative rate is a few per million for pairs exactly at the default
    threshold, and far lower for more similar pairs. ``block_size`` controls partitioning and does not affect results.

    Text is split on ASCII whitespace and words are compared exactly. A text with fewer than ``shingle_size`` words is a
    single shingle, so it matches only exact duplicates. Null, empty and blank texts are duplicates of each other, as
    are repeated rows. Null ids sort last, and empty input produces an empty result.
    """
    search = _SimilaritySearch(docs, threshold, shingle_size, tolerance, block_size)
    n_blocks = col("n_blocks")
    assignments = _assign_tiles(
        _group_members(search.sets, block_size),
        _hash_to_block(n_blocks),
        lit(0),
        n_blocks - 1,
    )
    return search.outcome(search.verify(search.screen(assignments), search.texts))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tolerance: float = 1e-7,
    block_size: int = 1024,
) -> DataFrame:
    """Deduplicate documents in time linear in the size of a near-duplicate class.

    The result matches ``jaccard_join(...).survivors()``, including edge cases. The first pass compares sets only within
    their blocks, which is enough to connect near-duplicates. The second compares sets outside a group's largest class
    with all members of the group, so every link that would merge two classes is still found.
    """
    search = _SimilaritySearch(docs, threshold, shingle_size, tolerance, block_size)
    with Steps() as steps:
        members = materialize(_group_members(search.sets, block_size), steps)
        multi_block = members.filter(col("n_blocks") > 1)
        candidates = search.screen(_assign_intra_block_tiles(members, block_size))
        required_sets = search.sets.join(
            candidates.select("set_id").union(multi_block.select("set_id")),
            "set_id",
            "left_semi",
        )
        texts = materialize(
            search.texts.join(required_sets.select("row"), "row"), steps
        )
        links = search.verify(candidates, texts)
        if not multi_block.isEmpty():
            loads = search.sets.select("set_id", _estimated_load())
            labelled = materialize(
                multi_block.join(loads, "set_id").join(
                    _components(links), "set_id", "left"
                ),
                steps,
            )
            links = links.union(
                search.verify(
                    search.screen(_assign_unmerged_tiles(labelled, block_size)), texts
                )
            )
    return search.outcome(links).survivors()


class _SimilaritySearch:
    """Holds a corpus's distinct ``sets`` and ``texts`` and runs candidate pruning, verification and clustering."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_size: int,
        tolerance: float,
        block_size: int,
    ):
        if shingle_size < 1 or block_size < 1 or not 0 < tolerance < 1:
            raise ValueError(
                "the width and the block size must be at least 1, and the tolerance between 0 and 1"
            )
        if not 0 < threshold <= 1 or minhash.lsh_miss_probability(threshold) > 0.01:
            raise ValueError(
                f"the signatures serve thresholds from about 0.67 to 1, got {threshold}"
            )
        self.docs = docs
        self.threshold = threshold
        self.width = shingle_size
        self.fewest = minhash.min_matches_per_checkpoint(threshold, tolerance)
        texts = docs.select(_row_key(), sanitize_text())
        self.texts = texts.dropDuplicates(["row"])
        self.sketches = materialize(_compute_signatures(texts, shingle_size))
        self.sets = materialize(
            self.sketches.groupBy("fingerprint")
            .agg(
                count("*").alias("n_copies"),
                F.min("row").alias("row"),
                *[any_value(name).alias(name) for name in ("n_shingles", "signature")],
            )
            .withColumn("set_id", monotonically_increasing_id())
        )

    def screen(self, assignments: DataFrame) -> DataFrame:
        """Return one row per set and tile in which the set still has a candidate pair after pruning."""
        members = (
            assignments.join(self.sets.select("set_id", "signature"), "set_id")
            .withColumn("other", explode(sequence("first_other", "last_other")))
            .withColumns(
                {
                    "low_block": least("block", "other"),
                    "high_block": greatest("block", "other"),
                }
            )
        )
        return materialize(_filter_candidates(members, self.fewest))

    def verify(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        assignments = candidates.groupBy("set_id").agg(
            collect_list(struct(*TILE_KEY, "block", "bands")).alias("seats")
        )
        with_texts = self.sets.join(assignments, "set_id").join(texts, "row")
        members = with_texts.select(
            "set_id", "n_copies", "signature", "text", inline("seats")
        )
        return materialize(
            _verify_candidates(members, self.fewest, self.threshold, self.width)
        )

    def outcome(self, links: DataFrame) -> NearDuplicates:
        return NearDuplicates(
            self.docs, self.sketches, materialize(_assign_classes(self.sets, links))
        )


def _row_key() -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts by id with nulls last."""
    return struct(
        doc_id().isNull().alias("no_id"), doc_id(), xxhash64("text").alias("text_hash")
    ).alias("row")


def _compute_signatures(texts: DataFrame, shingle_size: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = minhash.shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "fingerprint": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "signature": list(minhash.signatures(sets)),
                }
            )

    row_type = texts.schema["row"].dataType.simpleString()
    return map_batches(
        texts,
        sketch_batches,
        f"row {row_type}, fingerprint binary, n_shingles long, signature array<long>",
    )


def _estimated_load() -> Column:
    return greatest(col("n_shingles"), lit(SHINGLES_PER_SLOT)).alias("load")


def _group_members(sets: DataFrame, block_size: int) -> DataFrame:
    """Return one row per set and group, with a bitmask of the ``bands`` that map the set to that group."""
    band_entries = sets.select(
        "set_id", _estimated_load(), posexplode("signature").alias("band", "key")
    )
    buckets = materialize(
        band_entries.groupBy("key", "band")
        .agg(
            count("*").alias("n_sets"),
            F.sum("load").alias("load"),
            F.min("set_id").alias("anchor"),
        )
        .filter(col("n_sets") > 1)
    )
    # Round the block count up to a power of two so that buckets of the same near-duplicates are split the same way.
    log2_blocks = greatest(
        ceil(log2(col("load") / (block_size * SHINGLES_PER_SLOT))), lit(0)
    )
    return (
        join_summary(band_entries.drop("load"), buckets, ["key", "band"], "n_sets")
        .groupBy(
            "set_id",
            "anchor",
            F.pow(lit(2), log2_blocks).cast("long").alias("n_blocks"),
        )
        .agg(bit_or(expr("shiftleft(1L, band)")).alias("bands"))
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("set_id"), n_blocks)


def _assign_tiles(
    members: DataFrame, block: Column, first_other: Column, last_other: Column
) -> DataFrame:
    """Assign each member a ``block`` in its group and an inclusive range of blocks to compare against."""
    block_range = first_other.alias("first_other"), last_other.alias("last_other")
    return members.select(
        "set_id", *GROUP_KEY, "bands", block.alias("block"), *block_range
    )


def _assign_intra_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles that compare each block only with itself and the representatives of its child blocks.

    In multi-block groups, a pair may match in any band.
    """
    n_blocks = col("n_blocks")
    block = col("block")
    primary_block = _hash_to_block(n_blocks)
    is_representative = (primary_block > 0) & (
        pmod(
            xxhash64("anchor", "set_id"),
            lit(max(block_size // REPRESENTATIVES_PER_BLOCK, 1)),
        )
        == 0
    )
    blocks = when(
        is_representative, array(primary_block, shiftright(primary_block, 1))
    ).otherwise(array(primary_block))
    band_mask = when(n_blocks > 1, 2**minhash.BANDS - 1).otherwise(col("bands"))
    return _assign_tiles(
        members.withColumn("bands", band_mask).withColumn("block", explode(blocks)),
        block,
        block,
        block,
    )


def _assign_unmerged_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Move sets outside their group's largest ``component`` by load to extra blocks, and assign only their tiles."""
    members = members.withColumn("component", coalesce("component", "set_id"))
    component_stats = members.groupBy(*GROUP_KEY, "component").agg(
        F.sum("load").alias("load"), count("*").alias("n_sets")
    )
    group_stats = component_stats.groupBy(*GROUP_KEY).agg(
        F.max(struct("load", "component"))["component"].alias("heaviest"),
        ceil((F.sum("load") - F.max("load")) / (block_size * SHINGLES_PER_SLOT)).alias(
            "n_extra"
        ),
        F.sum("n_sets").alias("n_sets"),
    )
    n_blocks = col("n_blocks")
    n_extra = col("n_extra")
    is_unmerged = col("component") != col("heaviest")
    block = when(is_unmerged, n_blocks + _hash_to_block(n_extra)).otherwise(
        _hash_to_block(n_blocks)
    )
    pending_members = join_summary(
        members, group_stats.filter(n_extra > 0), GROUP_KEY, "n_sets"
    )
    return _assign_tiles(
        pending_members,
        block,
        when(is_unmerged, 0).otherwise(n_blocks),
        n_blocks + n_extra - 1,
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition and sort by tile. The partition count is fixed because data size does not reflect compute cost."""
    return members.repartition(
        shuffle_partitions(members), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY, "block")


def _candidate_pairs(
    tile: pa.RecordBatch, min_matches: list[int]
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row index pairs that belong to this tile and pass pruning."""
    band_masks = tile["bands"].to_numpy()
    blocks = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    signatures_by_band = np.ascontiguousarray(
        tile["signature"].flatten().to_numpy().reshape(-1, minhash.BANDS).T
    )
    batch_size = PAIR_BATCH_SIZE // (len(high_rows) + 1) + 1
    for start in range(0, len(low_rows), batch_size):
        batch_rows = low_rows[start : start + batch_size]
        pair_masks = (band_masks[batch_rows, None] & band_masks[high_rows]) * (
            batch_rows[:, None] < high_rows
        )
        i, j = np.nonzero(pair_masks)
        yield minhash.prune_candidates(
            signatures_by_band,
            np.stack([batch_rows[i], high_rows[j]]),
            pair_masks[i, j],
            min_matches,
        )


def _filter_candidates(members: DataFrame, min_matches: list[int]) -> DataFrame:
    columns = ["set_id", *TILE_KEY, "block", "bands"]

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(tile.num_rows, bool)
        for pairs in _candidate_pairs(tile, min_matches):
            has_candidate[pairs] = True
        return tile.select(columns).filter(has_candidate)

    def filter_batches(batches: Batches) -> Batches:
        return merge_batches(
            map(filter_tile, consecutive_groups(batches, TILE_KEY)), 1 << 16
        )

    return map_batches(
        _repartition_by_tile(members.select(*columns, "signature")),
        filter_batches,
        ", ".join(f"{name} long" for name in columns),
    )


def _verify_candidates(
    members: DataFrame, min_matches: list[int], threshold: float, shingle_size: int
) -> DataFrame:
    """Verify pairs exactly. Per tile, return each linked set's count of linked rows and its component's ``root``."""

    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = pa.array(
            minhash.shingle_sets(batch["text"], shingle_size),
            pa.large_list(pa.uint64()),
        )
        return batch.drop_columns("text").append_column("shingles", sets)

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        pairs = np.concatenate(
            [np.empty((2, 0), np.int64), *_candidate_pairs(tile, min_matches)], axis=1
        )
        sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
        src, dst = pairs[:, minhash.jaccard_similarities(sets, pairs) >= threshold]
        set_ids = tile["set_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.bincount(src, n_copies[dst], len(n_copies)) + np.bincount(
            dst, n_copies[src], len(n_copies)
        )
        roots = _min_reachable_ids(set_ids, src, dst)
        links = {"set_id": set_ids, "root": roots, "n_links": n_links.astype(np.int64)}
        return pa.record_batch(
            {name: values[n_links > 0] for name, values in links.items()}
        )

    def verify_batches(batches: Batches) -> Batches:
        return merge_batches(
            map(verify_tile, consecutive_groups(map(with_shingles, batches), TILE_KEY)),
            1 << 16,
        )

    return map_batches(
        _repartition_by_tile(members),
        verify_batches,
        "set_id long, root long, n_links long",
    )


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = np.arange(len(sorted_ids))
    src = ranks[src]
    dst = ranks[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return sorted_ids[roots[ranks]]


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )


def _assign_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = materialize(
        _components(links)
        .join(link_counts, "set_id")
        .join(sets.select("set_id", "row"), "set_id")
    )
    canonical_rows = linked_sets.groupBy("component").agg(
        F.min("row").alias("first_row"), count("*").alias("n_sets")
    )
    labels = join_summary(
        linked_sets.drop("row"), canonical_rows, ["component"], "n_sets"
    )
    return sets.join(labels, "set_id", "left").select(
        "fingerprint",
        "n_copies",
        "row",
        coalesce("first_row", "row").alias("first_row"),
        (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
    )
