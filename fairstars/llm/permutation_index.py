"""Approximate maximum inner product search using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files" (2008). Vectors with
similar directions rank a fixed set of pivots in nearly the same order. Each vector is therefore represented by a
permutation of its nearest pivots and added to the posting list of each. A query scans the posting lists of its own
pivots, ranks candidates by the Spearman footrule distance between permutations, and reranks the top candidates by exact
inner product.

Rows are hash-partitioned into segments of bounded size, each with its own inverted index, so a hot pivot or vector does
not cause task skew. Each segment calibrates against brute-force search how many candidates it must rerank to reach the
target recall. Queries are then streamed through it in batches.
"""

import math
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from fairstars.llm.support.batches import Batches, consecutive_runs, map_batches
from fairstars.llm.support.words import segment_bounds
from fairstars.operators.ordering import top_per_group

CALIBRATION_PIVOTS = 128
# Number of rows each segment samples from itself as probe queries to estimate recall.
PROBES = 128
METADATA_SCHEMA = (
    "directions array<array<float>>, depth int, cosines array<double>, n_segments int"
)


class Pivots(NamedTuple):
    """Unit pivot ``directions``, the permutation length ``depth``, and the estimated cosine per footrule distance."""

    directions: np.ndarray
    depth: int
    cosines: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_pivots: int, depth: int, seed: int) -> "Pivots":
        """Build pivots from the sample's distinct unit vectors, padded with random ones up to ``n_pivots``."""
        sample_directions = np.unique(_l2_normalize(sample), axis=0)
        rng = np.random.RandomState(seed)
        padding = _l2_normalize(
            rng.normal(size=(n_pivots - len(sample_directions), sample.shape[1]))
        )
        pivots = cls(
            np.concatenate([rng.permutation(sample_directions), padding]).astype(
                np.float32
            ),
            depth,
            np.empty(0),
        )

        # Map distances to cosines by quantile matching over pivot pairs; the endpoints are known.
        permutations = pivots.orders(pivots.directions)
        inverted_index = InvertedFiles(permutations, n_pivots)
        distances = np.sort(
            np.concatenate(
                [
                    inverted_index.footrule(permutation)
                    for permutation in permutations[:CALIBRATION_PIVOTS]
                ]
            )
        )
        cosines = np.sort(
            pivots.directions[:CALIBRATION_PIVOTS] @ pivots.directions.T, axis=None
        )[::-1]
        unique_distances, starts, counts = np.unique(
            distances, return_index=True, return_counts=True
        )
        return pivots._replace(
            cosines=np.interp(
                np.arange(depth * (depth + 1) + 1),
                unique_distances,
                cosines[starts + counts // 2],
            )
        )

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
        neg_cosines = -_l2_normalize(vectors) @ self.directions.T
        nearest = np.sort(
            np.argpartition(neg_cosines, self.depth - 1, axis=1)[:, : self.depth],
            axis=1,
        )
        sort_indices = np.argsort(
            np.take_along_axis(neg_cosines, nearest, axis=1), axis=1, kind="stable"
        )
        return np.take_along_axis(nearest, sort_indices, axis=1).astype(np.int16)


class InvertedFiles:
    """Posting lists per pivot: the rows whose permutation contains it, and its weight (``depth`` - position) in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self.n_rows, self.depth = permutations.shape
        rows, positions = np.divmod(
            np.argsort(permutations, axis=None, kind="stable").astype(np.int32),
            self.depth,
        )
        self.sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        offsets = segment_bounds(self.sizes)[1:-1]
        self.rows, self.leads = np.split(rows, offsets), np.split(
            (self.depth - positions).astype(np.int16), offsets
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from ``permutation`` to each row. Missing pivots get position ``depth``.

        Disjoint permutations have distance ``depth * (depth + 1)``. Each shared pivot subtracts twice its lower weight.
        """
        pivots = permutation.tolist()
        query_weights = np.repeat(
            np.arange(self.depth, 0, -1, dtype=np.int16), self.sizes[permutation]
        )
        min_weights = np.minimum(
            np.concatenate([self.leads[pivot] for pivot in pivots]), query_weights
        )
        overlap = np.bincount(
            np.concatenate([self.rows[pivot] for pivot in pivots]),
            min_weights,
            self.n_rows,
        )
        return self.depth * (self.depth + 1) - 2 * overlap.astype(np.int64)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``entries`` (``vec_id``, ``embedding``, ``order``, ``segment``). Created by ``build_index``."""

    entries: DataFrame
    pivots: Pivots
    n_segments: int

    def search(
        self, queries: DataFrame, k: int, target_recall: float = 0.97
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

        Each segment reranks as many candidates as its ``PROBES`` probe queries need to reach ``target_recall``; a
        target of 1 makes the search exact. Candidates are selected by smallest footrule distance or, when norms differ,
        by the row's norm times the estimated cosine at its distance. Ties in score are broken by the smaller id.

        Queries must have the same columns as the indexed rows and unique ids. Rows with the query's id are excluded,
        and a query with fewer than ``k`` candidates returns all of them.
        """
        if k < 1 or not 0 < target_recall <= 1:
            raise ValueError(
                f"need at least 1 neighbour and a recall in (0, 1], got {k} and {target_recall}"
            )
        pivots = self.pivots

        def search_segments(batches: Batches) -> Batches:
            segment, loaded_segment_id = None, None
            for (segment_id, is_query), runs in groupby(
                consecutive_runs(batches, ["segment", "is_query"]), lambda x: x[0]
            ):
                if not is_query:
                    segment, loaded_segment_id = (
                        _Segment(pa.concat_batches([rows for _, rows in runs]), pivots),
                        segment_id,
                    )
                    n_reranked = segment.shortlist_for(k, target_recall)
                elif segment_id == loaded_segment_id:
                    yield from (
                        segment.search(query_batch, k, n_reranked)
                        for _, query_batch in runs
                    )

        all_segment_ids = explode(sequence(lit(0), lit(self.n_segments - 1)))
        replicated_queries = (
            _with_pivot_permutations(queries, pivots)
            .withColumn("segment", all_segment_ids)
            .withColumn("is_query", lit(True))
        )
        combined = self.entries.withColumn("is_query", lit(False)).unionByName(
            replicated_queries
        )
        ordered = combined.repartitionById(
            self.n_segments, "segment"
        ).sortWithinPartitions("segment", "is_query", "vec_id")
        candidates = map_batches(
            ordered, search_segments, "query_id long, vec_id long, score double"
        )
        top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def recall(self, queries: DataFrame, k: int, results: DataFrame) -> float:
        """Return the recall@k of ``results`` against exact search, or 1 if there are no true neighbours."""
        hits = results.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
        ground_truth = self.search(queries, k, target_recall=1).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory. Pivots are written last so a partial write cannot be loaded."""
        self.entries.write.parquet(f"{path}/entries")
        directions, depth, cosines = self.pivots
        metadata = [(directions.tolist(), depth, cosines.tolist(), self.n_segments)]
        self.entries.sparkSession.createDataFrame(
            metadata, METADATA_SCHEMA
        ).write.parquet(f"{path}/pivots")


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    """Load an index written by ``PermutationIndex.save``. Searching it computes permutations only for the queries."""
    directions, depth, cosines, n_segments = spark.read.parquet(
        f"{path}/pivots"
    ).first()
    pivots = Pivots(np.array(directions, np.float32), depth, np.array(cosines))
    return PermutationIndex(spark.read.parquet(f"{path}/entries"), pivots, n_segments)


def build_index(
    vectors: DataFrame,
    n_pivots: int = 2048,
    depth: int = 128,
    segment_rows: int = 16_384,
    seed: int = 0,
) -> PermutationIndex:
    """Build an index over ``vec_id`` and ``embedding``, using a hash-based sample of ``n_pivots`` rows as pivots.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite value.
    Shorter vectors are zero-padded, duplicate rows are separate candidates, and an empty index returns no matches.
    """
    if not 1 <= depth <= n_pivots < 2**15 or segment_rows < 1:
        raise ValueError(
            "need 1 <= depth <= n_pivots < 32768 and segments of at least 1 row"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    n_vectors, dimensions = valid_vectors.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    sample = (
        valid_vectors.orderBy(xxhash64(lit(seed), "vec_id", "embedding"))
        .limit(n_pivots)
        .toArrow()
    )
    pivots = Pivots.fit(
        _to_padded_matrix(sample["embedding"].combine_chunks(), dimensions or 1),
        n_pivots,
        depth,
        seed,
    )
    n_segments = max(math.ceil(n_vectors / segment_rows), 1)
    segment = pmod(xxhash64("vec_id", "embedding"), lit(n_segments)).cast("int")
    return PermutationIndex(
        _with_pivot_permutations(vectors, pivots).withColumn("segment", segment),
        pivots,
        n_segments,
    )


class _Segment:
    """An in-memory index segment: its entries, sorted by id, and their inverted index."""

    def __init__(self, entries: pa.RecordBatch, pivots: Pivots):
        self.pivots = pivots
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = _to_padded_matrix(
            entries["embedding"], pivots.directions.shape[1]
        )
        self.lengths = np.linalg.norm(self.vectors / np.abs(self.vectors).max(), axis=1)
        self.orders = self._orders(entries)
        self.files = InvertedFiles(self.orders, len(pivots.directions))

    def shortlist_for(self, k: int, target_recall: float) -> int:
        """Return the number of candidates to rerank for the probe queries to reach the target recall@k."""
        if target_recall == 1:
            return len(self.ids)
        ranks = []
        for probe in np.random.RandomState(0).permutation(len(self.ids))[:PROBES]:
            approx_scores = self._promise(self.ids[probe], self.orders[probe])
            exact_scores = np.where(
                approx_scores > -np.inf,
                self.vectors @ _l2_normalize(self.vectors[[probe]])[0],
                -np.inf,
            )
            top_k = np.argsort(-exact_scores)[:k]
            ranks.append(
                np.searchsorted(np.sort(-approx_scores), -approx_scores[top_k]) + 1
            )
        return max(math.ceil(np.quantile(np.concatenate(ranks), target_recall)), k)

    def search(
        self, queries: pa.RecordBatch, k: int, n_reranked: int
    ) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_padded_matrix(queries["embedding"], self.vectors.shape[1])
        cutoff = max(len(self.ids) - n_reranked, 0)
        neighbour_ids = []
        scores = []
        for query_id, vector, permutation in zip(
            query_ids, vectors, self._orders(queries)
        ):
            approx_scores = self._promise(query_id, permutation)
            candidates = np.flatnonzero(
                (approx_scores >= np.partition(approx_scores, cutoff)[cutoff])
                & (approx_scores > -np.inf)
            )
            # Avoid matmul: its rounding depends on row position, so identical vectors could get different scores.
            exact_scores = (self.vectors[candidates] * vector).sum(axis=1)
            top_k = np.argsort(-exact_scores, kind="stable")[:k]
            neighbour_ids.append(self.ids[candidates[top_k]])
            scores.append(exact_scores[top_k])
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
        return pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(neighbour_ids),
                "score": np.concatenate(scores),
            }
        )

    def _orders(self, batch: pa.RecordBatch) -> np.ndarray:
        return batch["order"].flatten().to_numpy().reshape(-1, self.pivots.depth)

    def _promise(self, query_id: int, permutation: np.ndarray) -> np.ndarray:
        """Estimate each row's inner product with a query, up to a scale factor. Rows with the query's id get -inf."""
        approx_scores = (
            self.pivots.cosines[self.files.footrule(permutation)] * self.lengths
        )
        approx_scores[
            np.searchsorted(self.ids, query_id) : np.searchsorted(
                self.ids, query_id, "right"
            )
        ] = -np.inf
        return approx_scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _with_pivot_permutations(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    def add_permutations(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                chunk = batch.slice(start, 512)
                permutations = pivots.orders(
                    _to_padded_matrix(chunk["embedding"], pivots.directions.shape[1])
                )
                yield chunk.append_column("order", pa.array(list(permutations)))

    valid_vectors = _filter_valid_vectors(vectors)
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    return map_batches(
        valid_vectors,
        add_permutations,
        f"vec_id long, embedding {embedding_type}, order array<smallint>",
    )


def _to_padded_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Values past ``dimensions`` only multiply zeros, so are dropped."""
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)
