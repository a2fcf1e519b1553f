"""Find members that frequently co-occur in small cells, without shuffling a row for every incidental co-occurrence.

Members are partitioned into blocks. Each cell has a posting list, with a packed 64-bit posting and a value per member.
The list is sent once to each block that owns one of its members, starting from that member. A block can therefore
count all co-occurrences of its members with later ones. It emits each candidate pair's rows contiguously, so that they
can be aggregated before any shuffle. Hot members sort last, so their co-occurrences are counted in their partners'
blocks. Co-occurrences between two hot members are distributed over all blocks and emitted unfiltered.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

from fairstars.functions.runs import run_batches, run_bounds, run_positions
from fairstars.operators.skew import join_summary
from fairstars.session import register_pickle_by_value
from fairstars.settings import ROWS_PER_SALT

register_pickle_by_value(__name__)

# A posting (the ``holder`` column) packs the member number into the high bits and the tag into the low bits.
NUMBER_BITS, TAG_BITS = 32, 31
TAG_MASK = 2**TAG_BITS - 1
MEETINGS_PER_TASK = 12_000_000
# One entry uses as much memory as this many co-occurrences.
COOCCURRENCES_PER_ENTRY = 6
COOCCURRENCES_PER_BATCH = 2**16
POSTING_LIST_SCHEMA = "block int, lengths binary, holders binary, values binary"

Test = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def find_candidate_cooccurrences(
    entries: DataFrame, members: DataFrame, n_cooccurrences: int, is_candidate: Test
) -> DataFrame:
    """Return one row for each cell shared by a pair that satisfies ``is_candidate``, or by two hot members.

    ``entries`` has one row per ``member`` and ``cell``, with a ``value``; its cells contain about ``n_cooccurrences``
    pairs in total. ``members`` lists each ``member`` to include, with its ``code`` (sequential from 1), ``n_entries``
    and a ``tag`` of ``TAG_BITS`` bits. The predicate receives the pairs' shared-cell counts and both members' tags.

    The result has the codes ``a`` and ``b``, in a consistent order, with ``tag_a``, ``tag_b``, ``value_a`` and
    ``value_b``. Unless both members are hot, a pair's rows are contiguous within one partition.
    """
    n_members, n_entries = members.agg(
        count("*"), zeroifnull(F.sum("n_entries"))
    ).first()
    estimated_cost = n_cooccurrences + COOCCURRENCES_PER_ENTRY * n_entries
    parallelism = min(
        entries.sparkSession.sparkContext.defaultParallelism,
        n_entries // ROWS_PER_SALT.of(entries) + 1,
    )
    n_blocks = parallelism * (estimated_cost // (MEETINGS_PER_TASK * parallelism) + 1)
    stride = n_members // n_blocks + 1
    if 2 * n_blocks * stride > 2**NUMBER_BITS:
        raise ValueError(
            f"fewer than {2 ** (NUMBER_BITS - 1)} members can be numbered, got {n_members}"
        )

    block = col("code") % n_blocks + when(
        col("n_entries") > ROWS_PER_SALT.of(entries), n_blocks
    ).otherwise(0)
    posting = shiftleft(block * stride + expr(f"code DIV {n_blocks}"), TAG_BITS) + col(
        "tag"
    )
    packed_members = members.select(
        "member", "n_entries", posting.alias("holder")
    ).hint("shuffle_hash")
    partition_id = pmod(xxhash64("cell"), lit(n_blocks)).cast("int").alias("part")
    postings = join_summary(entries, packed_members, ["member"], "n_entries").select(
        partition_id, "cell", "holder", "value"
    )
    partitions = postings.repartitionById(n_blocks, col("part")).groupBy("part")
    posting_lists = partitions.applyInArrow(
        lambda table: _build_posting_lists(table, n_blocks, stride), POSTING_LIST_SCHEMA
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _generate_block_candidates(
            pa.Table.from_batches(list(batches)), n_blocks, stride, is_candidate
        )

    value_type = entries.schema["value"].dataType.simpleString()
    schema = (
        f"holder_a bigint, value_a {value_type}, holder_b bigint, value_b {value_type}"
    )
    candidates = (
        posting_lists.repartitionById(n_blocks, col("block"))
        .groupBy("block")
        .applyInArrow(generate_candidates, schema)
    )
    for side in "ab":
        number_sql = f"shiftright(holder_{side}, {TAG_BITS})"
        code = expr(
            f"{number_sql} % {stride} * {n_blocks} + ({number_sql} DIV {stride}) % {n_blocks}"
        )
        candidates = candidates.withColumns(
            {side: code, f"tag_{side}": col(f"holder_{side}").bitwiseAND(TAG_MASK)}
        )
    return candidates.drop("holder_a", "holder_b")


def _serialize_columns(*columns: pa.Array | np.ndarray) -> bytes:
    """Serialize equal-length columns, compressing each with zstd. Unlike the shuffle codec, it uses entropy coding."""
    batch = pa.record_batch(list(columns), names=[*map(str, range(len(columns)))])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(cell: pa.BinaryScalar) -> list[pa.Array]:
    stream = pa.ipc.open_stream(
        cell.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return stream.read_next_batch().columns


def _encode_postings(postings: np.ndarray) -> bytes:
    """Delta-encode the member numbers, which ascend within a list, and serialize the postings as byte planes."""
    deltas = np.diff(postings >> TAG_BITS, prepend=0) & 2**NUMBER_BITS - 1
    words = deltas | (postings & TAG_MASK) << NUMBER_BITS
    return _serialize_columns(
        *np.ascontiguousarray(words.view(np.uint8).reshape(-1, 8).T)
    )


def _decode_postings(cell: pa.BinaryScalar) -> np.ndarray:
    words = (
        np.column_stack([plane.to_numpy() for plane in _deserialize_columns(cell)])
        .view(np.int64)
        .ravel()
    )
    member_numbers = np.cumsum(words.astype(np.uint32), dtype=np.uint32).astype(
        np.int64
    )
    return member_numbers << TAG_BITS | words >> NUMBER_BITS


def _factorize(column: pa.Array) -> np.ndarray:
    """Map equal values to the same integer. Hashing is faster than ranking, but would distinguish 0.0 from -0.0."""
    if pa.types.is_floating(column.type):
        return pc.rank(column, tiebreaker="dense").to_numpy()
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _sort_postings(partition: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return postings and values sorted by cell and member number, and how many postings follow each in its cell."""
    cells = partition.select(["cell"])
    while any(pa.types.is_struct(dtype) for dtype in cells.schema.types):
        cells = cells.flatten()
    cell_ids, *other_field_ids = [
        _factorize(column.combine_chunks()).astype(np.int64) for column in cells.columns
    ]
    for field_ids in other_field_ids:
        cell_ids = np.unique(cell_ids << NUMBER_BITS | field_ids, return_inverse=True)[
            1
        ]
    postings = partition["holder"].to_numpy()
    order = np.argsort(cell_ids << NUMBER_BITS | postings >> TAG_BITS)
    bounds = run_bounds(cell_ids[order])
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(order)) - 1
    return postings[order], partition["value"].combine_chunks().take(order), n_following


def _build_posting_lists(partition: pa.Table, n_blocks: int, stride: int) -> pa.Table:
    """Build a partition's posting lists per target block. Lists of only hot members use the partition id as block."""
    postings, values, n_following = _sort_postings(partition)
    block_ids = np.minimum((postings >> TAG_BITS) // stride, n_blocks)
    partition_id = partition["part"][0].as_py()
    is_first = np.concatenate(
        [[True], (block_ids[1:] != block_ids[:-1]) | (n_following[:-1] == 0)]
    )
    starts = np.flatnonzero(is_first & (n_following > 0))
    starts = starts[np.argsort(block_ids[starts], kind="stable")]
    output_rows = []
    for first, end in pairwise(run_bounds(block_ids[starts])):
        list_starts = starts[first:end]
        block_id = int(block_ids[list_starts[0]])
        lengths = n_following[list_starts] + 1
        indices = run_positions(list_starts, lengths)
        encoded = (
            _serialize_columns(lengths.astype(np.int32)),
            _encode_postings(postings[indices]),
            _serialize_columns(values.take(indices)),
        )
        output_rows.append(
            (block_id if block_id < n_blocks else partition_id, *encoded)
        )
    schema = pa.schema(
        [
            ("block", pa.int32()),
            *[(name, pa.binary()) for name in ("lengths", "holders", "values")],
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in output_rows], schema
    )


def _generate_block_candidates(
    posting_lists: pa.Table, n_blocks: int, stride: int, is_candidate: Test
) -> Iterator[pa.RecordBatch]:
    """Yield a block's candidate co-occurrences, grouped by pair, for one batch of members at a time."""
    lengths = np.concatenate(
        [_deserialize_columns(cell)[0].to_numpy() for cell in posting_lists["lengths"]]
    )
    values = pa.concat_arrays(
        [_deserialize_columns(cell)[0] for cell in posting_lists["values"]]
    )
    postings = np.concatenate(
        [_decode_postings(cell) for cell in posting_lists["holders"]]
    )
    ends = lengths.cumsum()
    min_hot_posting = n_blocks * stride << TAG_BITS
    in_hot_list = np.repeat(postings[ends - lengths] >= min_hot_posting, lengths)
    local_idx = np.flatnonzero(
        (postings < (posting_lists["block"][0].as_py() + 1) * stride << TAG_BITS)
        | in_hot_list
    )
    n_following = ends[np.searchsorted(ends, local_idx, "right")] - local_idx - 1
    member_order = np.argsort(postings[local_idx])
    local_idx = local_idx[member_order]
    n_following = n_following[member_order]
    member_bounds = run_bounds(postings[local_idx])
    for first, end in run_batches(
        np.append(0, n_following.cumsum())[member_bounds],
        COOCCURRENCES_PER_BATCH,
        COOCCURRENCES_PER_BATCH,
    ):
        batch = slice(member_bounds[first], member_bounds[end])
        idx_a = np.repeat(local_idx[batch], n_following[batch])
        idx_b = run_positions(local_idx[batch] + 1, n_following[batch])
        postings_a = postings[idx_a]
        postings_b = postings[idx_b]
        pair_keys = postings_a >> TAG_BITS << NUMBER_BITS | postings_b >> TAG_BITS
        order = np.argsort(pair_keys)
        bounds = run_bounds(pair_keys[order])
        unique_idx = order[bounds[:-1]]
        counts = np.diff(bounds)
        is_selected = is_candidate(
            counts, postings_a[unique_idx] & TAG_MASK, postings_b[unique_idx] & TAG_MASK
        ) | (postings_a[unique_idx] >= min_hot_posting)
        # Exclude self-pairs, which arise when a member appears twice in a cell.
        selected_idx = order[
            np.repeat(
                is_selected & (postings_a[unique_idx] != postings_b[unique_idx]), counts
            )
        ]
        columns = [
            postings_a[selected_idx],
            values.take(idx_a[selected_idx]),
            postings_b[selected_idx],
            values.take(idx_b[selected_idx]),
        ]
        yield pa.record_batch(
            columns, names=["holder_a", "value_a", "holder_b", "value_b"]
        )
