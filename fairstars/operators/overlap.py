"""Exact set similarity joins that avoid enumerating every pair of sets containing a frequent item.

The input is a table of *entries*: a ``member`` (e.g. a product) contains an ``item`` (e.g. one of its reviewers).
Co-occurrences on infrequent items are counted within tasks by ``fairstars.operators.meetings``, and a pair remains a
candidate only if its frequent items could bring it up to the required overlap.

For frequent items, both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): members that share k
items must share one that is not among the k - 1 most frequent items of either. Each member's most frequent items form
its *suffix* and the rest its *prefix*. Candidates are generated from prefix items, and suffix items are looked up only
for those candidates. No member, item or pair is dropped. When a frequent item falls in the prefix, its self-join is
split into tiles distributed across many tasks.

Members whose frequent items do not all fit in the suffix are *dense*. They must be compared with each other, which is
quadratic in the worst case, but dense pairs that share only frequent items are neither materialized nor shuffled: each
dense member's entries are packed into one row, and a pair is fully evaluated in the tile of its first shared item. A
caller's top-k filter per member runs in the same task.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fairstars.operators.meetings import TAG_BITS, find_candidate_cooccurrences
from fairstars.operators.ordering import (
    number_rows,
    top_per_group,
    with_exclusive_prefix_sums,
)
from fairstars.operators.skew import (
    join_salted,
    join_summary,
    apply_bloom_filter,
    split_hot_keys,
)
from fairstars.settings import FREQUENT_ITEM_THRESHOLD, shuffle_partitions
from fairstars.sources.scratch import checkpoint_as_table

# An item's members are hashed into at most this many buckets, and each pair of buckets forms a tile.
MAX_TILES_PER_SIDE = 256

# The 64-bit words of a member's bitmap, in which each of its items sets one bit.
BITMAP_COLUMNS = [f"bits{word}" for word in range(8)]

# Members with more entries than this are never packed into a single row. This does not affect results.
MAX_PACKED_ENTRIES = 256

# The low bits of a member's tag are a bitmap of its frequent items; the high bits count hash collisions in that bitmap.
# The count saturates, so a value at the cap is treated as unbounded.
FREQUENT_ITEM_BITS = 28
COLLISION_COUNT_CAP = 2 ** (TAG_BITS - FREQUENT_ITEM_BITS) - 1

# For size-dependent thresholds, a tag packs the member's size and then its frequent item count, each capped to fit.
FREQUENT_COUNT_CAP = 2**9 - 1
SET_SIZE_CAP = 2**TAG_BITS // (FREQUENT_COUNT_CAP + 1) - 1

PairExpression = Callable[[Column, Column], Column]


def find_overlapping_pairs(
    entries: DataFrame,
    min_shared: int,
    sums: dict[str, PairExpression] | None = None,
    slot: Sequence[str] = (),
    agree: PairExpression | None = None,
) -> DataFrame:
    """Return one row per unordered pair of members that share at least ``min_shared`` items.

    ``entries`` has one row per ``member`` and ``item``, with a ``value``. The result has ``member_a``, ``member_b``,
    their item counts ``size_a`` and ``size_b``, and ``n_common``. ``sums`` maps additional output columns to functions
    of the two members' values, which are summed over the shared items.

    Alternatively, items can be subdivided by the ``slot`` columns, with one entry per member, item and slot. An item is
    then shared if both members have entries in the same slot whose values satisfy ``agree``. It counts once, regardless
    of how many slots match.
    """
    if slot and sums:
        raise ValueError(
            "sums need a single value per member and item, so they cannot be combined with slots"
        )
    join_keys = ["item", *slot]
    sums = sums or {}
    agree = agree or (lambda left, right: lit(True))
    entries = checkpoint_as_table(entries)
    infrequent, frequent, n_cooccurrences = _split_by_item_frequency(entries, slot)
    members, encoded = _mark_suffix_items(entries, frequent, min_shared, slot)
    matches = _match_infrequent_items(
        infrequent, members, n_cooccurrences, join_keys, min_shared
    )
    if not encoded.filter(~col("is_aside")).isEmpty():
        matches = matches.union(
            _match_prefix_items(encoded, join_keys, min_shared).select(*matches.columns)
        )
    pairs = _aggregate_candidate_pairs(
        matches, members, encoded, join_keys, min_shared, sums, agree
    )
    dense = members.filter("is_dense")
    if dense.isEmpty():
        return pairs
    combined = infrequent.unionByName(frequent, allowMissingColumns=True)
    return pairs.union(
        _find_dense_pairs(dense, combined, encoded, join_keys, min_shared, sums, agree)
    )


def _split_by_item_frequency(
    entries: DataFrame, slot: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, int]:
    """Return the entries of infrequent items, those of frequent items, and the former's co-occurrence count.

    Frequent entries include ``crowd``, the item's frequency in its largest slot. Items are counted by hash, so a
    collision can only overestimate frequency. Most entries whose item belongs to a single member are filtered out.
    """
    hashed = entries.dropna(subset=["member", "item", *slot])
    count = col("count")
    hashed = hashed.withColumn("_item", xxhash64("item"))
    aggs = [
        F.max(count).alias("crowd"),
        F.sum(count).alias("n_entries"),
        F.sum(count * (count - 1)).alias("n_ends"),
    ]
    items = hashed.groupBy("_item", *slot).count().groupBy("_item").agg(*aggs)
    items = checkpoint_as_table(items.filter(col("crowd") > 1))
    is_frequent = col("crowd") > FREQUENT_ITEM_THRESHOLD.of(entries)
    n_cooccurrences = (
        items.filter(~is_frequent).agg(F.sum("n_ends")).first()[0] or 0
    ) // 2

    frequent_items = items.filter(is_frequent)
    maybe_frequent = join_summary(
        apply_bloom_filter(hashed, frequent_items.select("_item")),
        frequent_items,
        ["_item"],
        "n_entries",
        "left",
    )
    maybe_frequent = checkpoint_as_table(
        maybe_frequent.select(*entries.columns, "crowd")
    )
    known_infrequent = apply_bloom_filter(
        apply_bloom_filter(hashed, items.select("_item")),
        frequent_items.select("_item"),
        "left_anti",
    ).drop("_item")
    infrequent = known_infrequent.unionByName(
        maybe_frequent.filter(isnull("crowd")).drop("crowd")
    )
    return infrequent, maybe_frequent.filter(is_frequent), n_cooccurrences


def _match_infrequent_items(
    infrequent: DataFrame,
    members: DataFrame,
    n_cooccurrences: int,
    join_keys: list[str],
    min_shared: int,
) -> DataFrame:
    """Return matches on infrequent items for pairs that could reach ``min_shared``.

    ``unseen`` is a bound, derived from the pair's tags, on how much frequent items can contribute to that threshold.
    """
    half_bits = FREQUENT_ITEM_BITS // 2
    bit_counts = np.uint8([number.bit_count() for number in range(2**half_bits)])

    def is_candidate(
        counts: np.ndarray, tags_a: np.ndarray, tags_b: np.ndarray
    ) -> np.ndarray:
        common = tags_a & tags_b
        collisions = np.minimum(tags_a, tags_b) >> FREQUENT_ITEM_BITS
        n_bits = (
            bit_counts[common & 2**half_bits - 1]
            + bit_counts[common >> half_bits & 2**half_bits - 1]
        )
        return (counts + n_bits + collisions >= min_shared) | (
            collisions == COLLISION_COUNT_CAP
        )

    # A pair can match on the same item twice only with slots, so only then is the item needed for deduplication.
    item_cols = ["item"] if len(join_keys) > 1 else []
    join_key = struct(*join_keys) if item_cols else col("item")
    value = struct("item", "value") if item_cols else col("value")
    entries = infrequent.select("member", join_key.alias("cell"), value.alias("value"))
    matches = find_candidate_cooccurrences(
        entries, members, n_cooccurrences, is_candidate
    )

    collisions = shiftright(least("tag_a", "tag_b"), FREQUENT_ITEM_BITS)
    n_bits = bit_count(col("tag_a").bitwiseAND(col("tag_b")) % 2**FREQUENT_ITEM_BITS)
    max_remaining = (
        when(collisions == COLLISION_COUNT_CAP, min_shared)
        .otherwise(n_bits + collisions)
        .alias("unseen")
    )
    values = [
        col(f"value_{side}.value" if item_cols else f"value_{side}").alias(
            f"value_{side}"
        )
        for side in "ab"
    ]
    return matches.select(
        "a", "b", *[f"value_a.{name}" for name in item_cols], max_remaining, *values
    )


def _aggregate_candidate_pairs(
    matches: DataFrame,
    members: DataFrame,
    encoded: DataFrame,
    join_keys: list[str],
    min_shared: int,
    sums: dict[str, PairExpression],
    agree: PairExpression,
) -> DataFrame:
    """Aggregate ``matches`` by pair, add the remaining frequent-item matches, and filter by ``min_shared``."""
    values = col("value_a"), col("value_b")
    terms = {"n_common": lit(1), **{name: term(*values) for name, term in sums.items()}}
    totals = [F.sum(name).alias(name) for name in terms]

    def select_shared_items(df: DataFrame) -> DataFrame:
        """Return one row per pair and item, with its sum terms and ``unseen``, the bound on the remaining overlap."""
        columns = [
            "a",
            "b",
            "unseen",
            *[term.alias(name) for name, term in terms.items()],
        ]
        df = df.filter(agree(*values))
        return (
            df.select("item", *columns).distinct().drop("item")
            if len(join_keys) > 1
            else df.select(*columns)
        )

    in_order = col("a") < col("b")
    swapped = {"a": "b", "b": "a", "value_a": "value_b", "value_b": "value_a"}
    matches = matches.withColumns(
        {
            name: when(in_order, col(name)).otherwise(col(swapped[name]))
            for name in swapped
        }
    )
    candidates = checkpoint_as_table(
        select_shared_items(matches)
        .groupBy("a", "b")
        .agg(F.max("unseen").alias("unseen"), *totals)
        .filter(col("n_common") + col("unseen") >= min_shared)
    )
    unverified = candidates.filter(col("unseen") > 0).select("a", "b")
    remaining_matches = select_shared_items(
        _look_up_frequent_items(unverified, encoded, join_keys).withColumn(
            "unseen", lit(0)
        )
    )
    pairs = (
        candidates.unionByName(remaining_matches)
        .groupBy("a", "b")
        .agg(*totals)
        .filter(col("n_common") >= min_shared)
    )

    for side in ("a", "b"):
        member_lookup = members.select("code", "member", "size").toDF(
            side, f"member_{side}", f"size_{side}"
        )
        member_lookup = checkpoint_as_table(
            candidates.groupBy(side).count().join(member_lookup, side)
        )
        pairs = join_summary(pairs, member_lookup, [side], "count").drop("count")
    return pairs.select("member_a", "member_b", "size_a", "size_b", *terms)


def _find_dense_pairs(
    dense: DataFrame,
    entries: DataFrame,
    encoded: DataFrame,
    join_keys: list[str],
    min_shared: int,
    sums: dict[str, PairExpression],
    agree: PairExpression,
) -> DataFrame:
    """Find pairs of dense members that share only frequent items. Within a pair, keys are compared by 64-bit hash."""
    dense_entries = apply_bloom_filter(entries, dense.select("member")).join(
        dense, "member"
    )
    key_hash = xxhash64(*join_keys)
    sorted_entries = sort_array(
        collect_list(struct("crowd", *join_keys, key_hash.alias("digest"), "value"))
    )
    arrays = {
        "cells": sorted_entries["digest"],
        "items": sorted_entries["item"],
        "values": sorted_entries["value"],
    }
    packed = dense_entries.groupBy("member", "code", "size").agg(
        *[column.alias(name) for name, column in arrays.items()]
    )
    prefix_entries = encoded.filter(col("is_dense") & ~col("is_aside")).join(
        checkpoint_as_table(packed), "code"
    )
    sides = [
        _alias_pair_side(prefix_entries, join_keys, side, ["member", "size", *arrays])
        for side in "ab"
    ]

    def look_up(name: str, side: str, key: Column) -> Column:
        return element_at(
            f"{name}_{side}", array_position(f"cells_{side}", key).cast("int")
        )

    def get_values(key: Column) -> list[Column]:
        return [look_up("values", side, key) for side in "ab"]

    def sum_over_shared(term: PairExpression) -> Column:
        first = col("shared")[0]
        rest = F.slice("shared", 2, MAX_PACKED_ENTRIES)
        return aggregate(
            rest,
            term(*get_values(first)),
            lambda acc, key: acc + term(*get_values(key)),
        )

    shared_keys = F.filter(
        array_intersect("cells_a", "cells_b"), lambda key: agree(*get_values(key))
    )
    shared_if_first_match = F.filter(
        array(shared_keys), lambda keys: get(keys, 0) == key_hash
    )
    matches = _join_in_tiles(*sides, join_keys).filter(
        (col("a") < col("b")) & (_bitmap_overlap_upper_bound() >= min_shared)
    )
    items = array_distinct(transform("shared", lambda key: look_up("items", "a", key)))
    n_common = F.size(items if len(join_keys) > 1 else "shared")
    pairs = matches.withColumn("shared", explode(shared_if_first_match)).filter(
        n_common >= min_shared
    )
    return pairs.select(
        "member_a",
        "member_b",
        "size_a",
        "size_b",
        n_common,
        *map(sum_over_shared, sums.values()),
    )


def _alias_pair_side(
    encoded: DataFrame,
    join_keys: Sequence[str],
    side: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Alias the columns of encoded entries for one side of a self-join, ``a`` or ``b``."""
    names = [
        "value",
        "n_aside",
        "n_collisions",
        "is_dense",
        "is_aside",
        *BITMAP_COLUMNS,
        *extra_cols,
    ]
    return encoded.select(
        *join_keys,
        "crowd",
        col("code").alias(side),
        *[col(name).alias(f"{name}_{side}") for name in names],
    )


def _match_prefix_items(
    encoded: DataFrame, join_keys: Sequence[str], min_shared: int
) -> DataFrame:
    """Return matches on frequent items in both members' prefixes, for pairs that pass the bitmap filter."""
    prefix_entries = encoded.filter(~col("is_aside"))
    sparse = prefix_entries.filter(~col("is_dense"))
    in_order = col("a") < col("b")
    matches = _join_in_tiles(
        _alias_pair_side(sparse, join_keys, "a"),
        _alias_pair_side(prefix_entries, join_keys, "b"),
        join_keys,
    )
    matches = matches.filter(
        (in_order | col("is_dense_b")) & (_bitmap_overlap_upper_bound() >= min_shared)
    )
    return matches.withColumn("unseen", least("n_aside_a", "n_aside_b"))


def _look_up_frequent_items(
    pairs: DataFrame, encoded: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return each pair's remaining matches: on suffix items, or on all frequent items if both members are dense.

    The ordering of member codes guarantees that a shared item in the suffix of ``b`` is also in the suffix of ``a``.
    """
    remaining_entries = _alias_pair_side(
        encoded.filter(col("is_aside") | col("is_dense")), join_keys, "a"
    )
    probes = join_salted(pairs, remaining_entries, ["a"], fans_out=len(join_keys) > 1)
    probes = checkpoint_as_table(
        probes.select("a", "b", *join_keys, "value_a", "is_aside_a")
    )
    return join_salted(
        probes, _alias_pair_side(encoded, join_keys, "b"), ["b", *join_keys]
    ).filter(col("is_aside_a") | col("is_dense_b"))


def _mark_suffix_items(
    entries: DataFrame, frequent: DataFrame, min_shared: int, slot: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return members with at least ``min_shared`` items, each with a ``code`` and ``tag``, and their frequent entries.

    Items are ordered by frequency. A member's suffix, flagged by ``is_aside``, consists of the frequent items among its
    last ``min_shared - 1``. Codes are assigned in order of each member's first suffix item.
    """
    size = count_distinct("item") if slot else F.count("item")
    sizes = entries.groupBy("member").agg(
        size.alias("size"), F.count("*").alias("n_entries")
    )
    member_items = frequent.select("member", "item", "crowd")
    sort_key = struct("crowd", "item")
    member_items = member_items.distinct() if slot else member_items

    bits = bit_or(expr(f"shiftleft(1L, pmod(hash(item), {FREQUENT_ITEM_BITS}))"))
    tag = (
        shiftleft(
            least(F.count("*") - bit_count(bits), lit(COLLISION_COUNT_CAP)),
            FREQUENT_ITEM_BITS,
        )
        + bits
    )
    tags = member_items.groupBy("member").agg(
        tag.alias("tag"), (F.count("*") >= min_shared).alias("has_open")
    )
    suffixes = (
        top_per_group(
            member_items, ["member"], [desc("crowd"), desc("item")], min_shared - 1
        )
        .groupBy("member")
        .agg(F.count("*").alias("n_aside"), F.min(sort_key).alias("first_aside"))
    )
    members = (
        sizes.filter(col("size") >= min_shared)
        .join(tags, "member", "left")
        .join(suffixes, "member", "left")
    )
    # Checkpoint first, because a global sort evaluates its input twice.
    members = checkpoint_as_table(members.fillna({"tag": 0, "has_open": False}))
    members = number_rows(members, ["first_aside", "member"], "code")
    is_dense = col("has_open") & (col("n_entries") <= MAX_PACKED_ENTRIES)
    members = checkpoint_as_table(members.withColumn("is_dense", is_dense))

    # Only members with a frequent item in their prefix need a bitmap.
    bitmaps = (
        apply_bloom_filter(entries, members.filter("has_open").select("member"))
        .groupBy("member")
        .agg(*_bitmap_aggregates())
    )
    member_summary = members.filter(col("tag") > 0).join(bitmaps, "member", "left")
    encoded = join_summary(frequent, member_summary, ["member"], "n_entries").select(
        "code",
        "item",
        *slot,
        "value",
        "crowd",
        "is_dense",
        *BITMAP_COLUMNS,
        (col("size") - sum(bit_count(word) for word in BITMAP_COLUMNS)).alias(
            "n_collisions"
        ),
        zeroifnull("n_aside").alias("n_aside"),
        coalesce(sort_key >= col("first_aside"), lit(False)).alias("is_aside"),
    )
    return members, checkpoint_as_table(encoded)


def _bitmap_aggregates() -> list[Column]:
    bit = pmod(F.hash("item"), lit(64 * len(BITMAP_COLUMNS)))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    word = shiftright(bit, 6)
    return [
        bit_or(when(word == index, mask).otherwise(0)).alias(name)
        for index, name in enumerate(BITMAP_COLUMNS)
    ]


def _bitmap_overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's overlap, used to prune most false positives before the shuffle.

    Each shared item sets a bit in both bitmaps, unless it collides with another shared item.
    """
    common_bits = sum(
        bit_count(col(f"{word}_a").bitwiseAND(col(f"{word}_b")))
        for word in BITMAP_COLUMNS
    )
    return common_bits + least("n_collisions_a", "n_collisions_b")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by ``member`` and ``item`` for ``find_similar_pairs``, replacing most singleton items with null.

    An item that occurs once contributes only to its member's size. When most items are singletons, this costs the same
    single shuffle as plain deduplication and avoids storing, counting and probing them later.
    """
    non_hot, hot = split_hot_keys(entries.select("member", "item"), ["item"])
    is_repeated = F.count("*").over(Window.partitionBy(xxhash64("item"))) > 1
    flagged = non_hot.withColumn("recurs", is_repeated).withColumn(
        "item", when(col("recurs"), col("item"))
    )
    flagged = checkpoint_as_table(flagged)
    singletons, repeated = [
        flagged.filter(condition).drop("recurs")
        for condition in ("NOT recurs", "recurs")
    ]
    return singletons.union(
        (repeated if hot is None else repeated.union(hot)).distinct()
    )


def find_similar_pairs(
    entries: DataFrame,
    min_shared: int = 1,
    min_size: int = 1,
    min_containment: float = 0.0,
    min_jaccard: float = 0.0,
) -> DataFrame:
    """Return one row per unordered pair of members that meets the similarity thresholds.

    Both members must have at least ``min_size`` items. Their overlap must be at least ``min_shared`` items,
    ``min_containment`` of the smaller set and ``min_jaccard`` of the union. ``entries`` has one row per ``member`` and
    ``item``; the result has ``member_a``, ``member_b``, ``size_a``, ``size_b`` and ``n_common``. Each null item
    represents an item unique to its member.
    """

    def ceil_overlap(threshold: Column) -> Column:
        return greatest(ceil(threshold - 1e-9), lit(min_shared))

    def required_overlap(small: Column, large: Column) -> Column:
        return ceil_overlap(
            greatest(
                min_containment * small,
                min_jaccard * (small + large) / (1 + min_jaccard),
            )
        )

    def suffix_length(min_overlap: Column) -> Column:
        # A shorter suffix forces a quarter of the required overlap into the prefix, which prunes coincidental matches.
        return floor(min_overlap * 0.75)

    def is_candidate(
        counts: np.ndarray, tags_a: np.ndarray, tags_b: np.ndarray
    ) -> np.ndarray:
        small, large = [
            func(tags_a, tags_b) // (FREQUENT_COUNT_CAP + 1)
            for func in (np.minimum, np.maximum)
        ]
        threshold = np.maximum(
            min_containment * small, min_jaccard * (small + large) / (1 + min_jaccard)
        )
        max_remaining = np.minimum(
            tags_a & FREQUENT_COUNT_CAP, tags_b & FREQUENT_COUNT_CAP
        )
        return (counts + max_remaining >= np.maximum(threshold - 1e-6, min_shared)) | (
            max_remaining == FREQUENT_COUNT_CAP
        )

    entries = checkpoint_as_table(entries.select("member", "item"))
    infrequent, frequent, n_cooccurrences = _split_by_item_frequency(entries)
    members = _tag_with_sizes(entries, frequent, max(min_size, min_shared))
    size = col("size")
    size_a = col("size_a")
    size_b = col("size_b")
    min_overlap = required_overlap(size_a, size_b)

    # Candidate pairs that share an infrequent item. Here and below, ``a`` is the smaller member.
    keyed_entries = infrequent.select(
        "member", col("item").alias("cell"), lit(True).alias("value")
    )
    cooccurrences = find_candidate_cooccurrences(
        keyed_entries, members, n_cooccurrences, is_candidate
    )
    cooccurrences = cooccurrences.groupBy(
        least("a", "b").alias("code_a"), greatest("a", "b").alias("code_b")
    ).count()
    for side in "ab":
        member_lookup = members.select("code", "member", "size", "n_crowded")
        member_lookup = member_lookup.toDF(
            f"code_{side}", side, f"size_{side}", f"n_crowded_{side}"
        )
        cooccurrences = join_salted(
            checkpoint_as_table(cooccurrences), member_lookup, [f"code_{side}"]
        )
    cooccurrences = cooccurrences.filter(
        col("count") + least("n_crowded_a", "n_crowded_b") >= min_overlap
    )
    candidates = cooccurrences.select("a", "b", "size_a", "size_b")

    def select_prefix(
        ranked: DataFrame, side: str, overlap_lower_bound: Column
    ) -> DataFrame:
        prefix = ranked.filter(col("n_busier") >= suffix_length(overlap_lower_bound))
        return prefix.withColumnsRenamed(
            {"member": side, "size": f"size_{side}", "n_busier": f"n_busier_{side}"}
        )

    # Candidate pairs that share only frequent items. Each prefix is sized for the lowest overlap any match requires.
    eligible = members.filter(
        col("n_crowded") >= ceil_overlap(min_jaccard * size)
    ).select("member", "size")
    if not eligible.isEmpty():
        ranked = join_summary(frequent, eligible, ["member"], "size")
        ranked = with_exclusive_prefix_sums(
            ranked, ["member"], [desc("crowd"), desc("item")], {"n_busier": lit(1)}
        )
        ranked = checkpoint_as_table(ranked)
        sides = select_prefix(ranked, "a", required_overlap(size, size)), select_prefix(
            ranked, "b", ceil_overlap(min_jaccard * size)
        )
        candidates = candidates.union(
            _join_in_tiles(*sides, ["item"])
            .filter((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
            .filter(
                (min_overlap <= size_a)
                & (least("n_busier_a", "n_busier_b") >= suffix_length(min_overlap))
            )
            .groupBy(*candidates.columns)
            .agg(F.count("*").alias("n_proven"))
            .filter(col("n_proven") + suffix_length(min_overlap) >= min_overlap)
            .drop("n_proven")
        ).distinct()
    candidates = checkpoint_as_table(candidates)

    # Compute each candidate's exact overlap by looking up the smaller member's items in the larger member's.
    non_null_entries = entries.filter(isnotnull("item"))
    items_a, items_b = [
        apply_bloom_filter(non_null_entries.toDF(side, "item"), candidates.select(side))
        for side in "ab"
    ]
    probes = checkpoint_as_table(join_salted(items_a, candidates, ["a"], fans_out=True))
    return (
        join_salted(probes, items_b, ["b", "item"], "left_semi")
        .groupBy(
            col("a").alias("member_a"), col("b").alias("member_b"), "size_a", "size_b"
        )
        .agg(F.count("*").alias("n_common"))
        .filter(col("n_common") >= min_overlap)
    )


def _tag_with_sizes(
    entries: DataFrame, frequent: DataFrame, min_size: int
) -> DataFrame:
    """Return members of at least ``min_size`` with ``size``, ``n_crowded``, ``tag`` and a ``code`` ordered by size."""
    sizes = (
        entries.groupBy("member")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    members = sizes.join(
        frequent.groupBy("member").agg(F.count("*").alias("n_crowded")),
        "member",
        "left",
    )
    tag = least("size", lit(SET_SIZE_CAP)) * (FREQUENT_COUNT_CAP + 1) + least(
        "n_crowded", lit(FREQUENT_COUNT_CAP)
    )
    members = members.fillna({"n_crowded": 0}).withColumns(
        {"tag": tag, "n_entries": col("size")}
    )
    return checkpoint_as_table(
        number_rows(checkpoint_as_table(members), ["size", "member"], "code")
    )


def _join_in_tiles(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join members ``a`` and ``b`` on ``join_keys``, splitting hot keys into tiles. Each match occurs in one tile."""
    n_buckets = least(
        ceil(col("crowd") / FREQUENT_ITEM_THRESHOLD.of(left)), lit(MAX_TILES_PER_SIDE)
    )
    tile_keys = [*join_keys, "strip_a", "strip_b"]
    # The join output is far larger than its input, so use extra partitions that AQE will not coalesce by input size.
    n_partitions = 4 * shuffle_partitions(left)
    left, right = [
        df.withColumn(f"strip_{side}", pmod(xxhash64(side), n_buckets))
        .withColumn(f"strip_{other_side}", explode(sequence(lit(0), n_buckets - 1)))
        .drop("crowd")
        .repartition(n_partitions, *tile_keys)
        for df, side, other_side in ((left, "a", "b"), (right, "b", "a"))
    ]
    return left.join(right, tile_keys)
