import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length

from fairstars.llm import queries
from fairstars.llm.sharding import assign_shards, allocate_to_least_loaded, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    documents,
    generate_text,
    read_sample_rows,
)


def expected_shard_loads(sizes, shards):
    loads = [(0, shard) for shard in range(shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, (loads[0][0] + size, loads[0][1]))
    return {shard: load for load, shard in loads if load}


def shard_by_text(docs, shards):
    size = octet_length("text") + 1
    return assign_shards(docs, shards, col("text"), size, keep=["doc_id", "text"])


def assert_valid_shard_assignment(assignments, shards):
    """Validate (text, size, shard, slot) rows.

    Identical texts must share a shard, slots must be contiguous from zero, and shard loads must match
    sequential greedy (largest-first) scheduling.
    """
    group_sizes = Counter()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for text, size, shard, slot in assignments:
        assert size == len((text or "").encode()) + 1
        group_sizes[text or ""] += size
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert len({(text or "", shard) for text, _, shard, _ in assignments}) == len(
        group_sizes
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert loads == expected_shard_loads(group_sizes.values(), shards)


@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 60), max_size=12),
    st.integers(1, 9),
)
def test_bulk_allocation_matches_sequential_greedy(histogram, shards):
    loads = [(0, shard) for shard in range(shards)]
    allocated = Counter()
    for size, count in sorted(histogram.items(), reverse=True):
        allocated.update(
            {
                shard: size * quota
                for shard, quota in allocate_to_least_loaded(loads, size, count).items()
            }
        )
    assert allocated == expected_shard_loads(Counter(histogram).elements(), shards)


def test_bulk_allocation_scales_to_a_trillion_groups():
    assert allocate_to_least_loaded(
        [(0, 0), (0, 1), (10**11, 2)], 1, 10**12 + 10**11
    ) == {0: 4 * 10**11, 1: 4 * 10**11, 2: 3 * 10**11}


@pytest.mark.parametrize("shards", [1, 5, 400])
def test_sharding_matches_sequential_greedy_with_edge_cases_and_hot_keys(
    strained, shards
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1),
        *["hot"] * 100,
        *[f"{n:03d}" for n in range(100)],
    ]
    rows = [
        *enumerate(texts),
        *[(1000 + n, generate_text(n, n)) for n in range(60)],
        (5, "twice"),
        (5, "twice"),
        (None, "?"),
    ]
    assignments = shard_by_text(documents(strained, rows), shards).collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert_valid_shard_assignment([row[1:] for row in assignments], shards)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shard_by_text(
            documents(spark, [(n, generate_text(n, n)) for n in range(50)]), 2
        ),
        str(tmp_path / "out"),
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_by_text(documents(spark, []), 8).isEmpty()
    with pytest.raises(ValueError):
        shard_by_text(documents(spark, []), 0)


def test_sample_corpus_shards_are_balanced(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    rows = queries.balanced_shards(spark, SAMPLE_DIR).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_valid_shard_assignment(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in rows], 8
    )
