"""Skew-aware joins and repartitioning that spread hot keys, such as a shared account or a best seller, across tasks.

Adaptive query execution (AQE) cannot split a skewed join when one side was just aggregated on the join key, as in
nearly every join here. Hot keys are therefore salted: their rows are distributed over several salts, and the other
side's rows are replicated for each salt. All other keys have one salt and cost the same as in a plain join. Spark can
still broadcast a side that is below its broadcast threshold.

Only the list of hot keys is sent to every task, and it is capped at ``MAX_HOT_KEYS``. A key excluded by the cap holds
less than ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted, with the same result.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    listagg,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from fairstars.settings import ROWS_PER_SALT, shuffle_partitions

log = logging.getLogger(__name__)

MAX_HOT_KEYS = 50_000
# This many salts per partition already spread a key evenly; more would only increase replication of the other side.
MAX_SALTS_PER_PARTITION = 8
# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLES_PER_SALT = 100
SALT_COLUMN = "_salt"
BLOOM_FILTER_MAX_WORDS = 2**19


def rebalance(df: DataFrame, n_partitions: int, cache: bool = False) -> DataFrame:
    """Repartition round-robin into exactly ``n_partitions`` partitions, optionally caching the result."""
    if n_partitions < 1:
        raise ValueError(
            f"the number of partitions must be at least 1, got {n_partitions}"
        )
    repartitioned = df.repartition(n_partitions)
    planned_partitions = (
        repartitioned._jdf.queryExecution()
        .sparkPlan()
        .outputPartitioning()
        .numPartitions()
    )
    log.info("the rows are in %d partitions", planned_partitions)
    return repartitioned.cache() if cache else repartitioned


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``summary`` with one row per key, salting by the row counts in ``size_col``.

    Hot keys are identified from the summary, so no extra pass over ``df`` is needed and the join stays lazy.
    ``size_col`` only affects salting, so an estimate gives the same result.
    """
    return (
        salt_rows(df, summary, on, size_col)
        .join(salt_summary(summary, size_col), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def salt_rows(
    df: DataFrame, summary: DataFrame, on: Sequence[str], size_col: str
) -> DataFrame:
    """Assign each row one of its key's salts, for the "many" side of ``join_summary``."""
    with_counts = _with_salt_counts(df, summary, on, size_col)
    return with_counts.withColumn(SALT_COLUMN, _assign_salt(col("_salts"))).drop(
        "_salts"
    )


def join_many_to_many(
    df: DataFrame, other: DataFrame, on: Sequence[str], sizes: DataFrame, how: str
) -> DataFrame:
    """Build a lazy, salted many-to-many join (inner or left). ``sizes`` holds each key's output ``size``."""
    left, right = [_with_salt_counts(side, sizes, on, "size") for side in (df, other)]
    left = left.withColumn(
        SALT_COLUMN, _assign_salt(col("_salts"), vary_with=df.columns)
    ).drop("_salts")
    right = right.withColumn(SALT_COLUMN, _explode_salts(col("_salts"))).drop("_salts")
    return left.join(right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def _with_salt_counts(
    df: DataFrame, summary: DataFrame, on: Sequence[str], size_col: str
) -> DataFrame:
    # Ordering by all columns prevents column pruning, so Spark computes the summary once and reuses it.
    sorted_hot_keys = summary.filter(col(size_col) > ROWS_PER_SALT.of(df)).orderBy(
        desc(size_col), *summary.columns
    )
    salt_counts = sorted_hot_keys.limit(MAX_HOT_KEYS).select(
        *on, _salt_count(df, col(size_col)).alias("_salts")
    )
    return df.join(broadcast(salt_counts), list(on), "left").withColumn(
        "_salts", coalesce("_salts", lit(1))
    )


def salt_summary(summary: DataFrame, size_col: str) -> DataFrame:
    """Replicate each row once per salt of its key, for the "one" side of ``join_summary``."""
    return summary.withColumn(
        SALT_COLUMN, _explode_salts(_salt_count(summary, col(size_col)))
    )


def join_salted(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting any hot keys in ``df``, including null.

    Hot keys are detected eagerly from a sample of ``df``; prefer ``join_summary`` when counts are already available.
    Set ``fans_out`` if a key can also have many rows in ``other``. Keys are then sized by their output row count.
    """
    n_salts = _hot_key_salt_counts(
        _join_output_sizes(df, other, on) if fans_out else _estimate_key_sizes(df, on)
    )
    if n_salts is None:
        return df.join(other, list(on), how)
    left, right = [side.withColumn("_digest", xxhash64(*on)) for side in (df, other)]
    # In a fan-out join, a few rows in one input partition can produce many, so the salt also depends on row content.
    left = left.withColumn(
        SALT_COLUMN, _assign_salt(n_salts, vary_with=df.columns if fans_out else ())
    ).drop("_digest")
    right = right.withColumn(SALT_COLUMN, _explode_salts(n_salts)).drop("_digest")
    return left.join(right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def split_hot_keys(
    df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key fits in one task and hot-key rows (None if sampling finds no hot keys)."""
    n_salts = _hot_key_salt_counts(_estimate_key_sizes(df, on))
    if n_salts is None:
        return df, None
    hashed = df.withColumn("_digest", xxhash64(*on))
    return hashed.filter(n_salts == 1).drop("_digest"), hashed.filter(n_salts > 1).drop(
        "_digest"
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows that match ``keys`` on all its columns, plus some false positives, without shuffling ``df``.

    Each key sets one bit in a broadcast Bloom filter of at most ``BLOOM_FILTER_MAX_WORDS`` words. Set ``how`` to
    ``left_anti`` to return the complement.
    """
    key_hash = xxhash64(
        *[col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    word = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_MAX_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom_filter),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def _key_counts(df: DataFrame, on: Sequence[str], count_col: str) -> DataFrame:
    """Count rows by key hash, which is compact and never null. Colliding keys simply get the same salt count."""
    return df.groupBy(xxhash64(*on).alias("digest")).agg(
        count("*").cast("double").alias(count_col)
    )


def _estimate_key_sizes(df: DataFrame, on: Sequence[str]) -> DataFrame:
    fraction = min(1.0, SAMPLES_PER_SALT / ROWS_PER_SALT.of(df))
    sample_counts = _key_counts(
        df.select(*on).sample(fraction, seed=0), on, "sightings"
    )
    return sample_counts.withColumn("size", col("sightings") / fraction)


def _join_output_sizes(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    counts = _key_counts(df, on, "n_rows").join(
        _key_counts(other, on, "n_matches"), "digest", "left"
    )
    return counts.withColumn("size", col("n_rows") * coalesce("n_matches", lit(1)))


def _hot_key_salt_counts(sizes: DataFrame) -> Column | None:
    """Return an expression mapping ``_digest`` to its salt count (a power of two), or None if there are no hot keys."""
    hot_keys = (
        sizes.filter(col("size") > ROWS_PER_SALT.of(sizes))
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    exponent = ceil(log2(_salt_count(sizes, col("size"))))
    tiers = (
        hot_keys.groupBy(exponent)
        .agg(listagg(col("digest").cast("string"), ","))
        .collect()
    )
    cases = [
        when(expr(f"_digest IN ({key_hashes})"), 2**power)
        for power, key_hashes in tiers
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _salt_count(df: DataFrame, size: Column) -> Column:
    target_salts = greatest(size / ROWS_PER_SALT.of(df), lit(1))
    return ceil(
        least(target_salts, lit(MAX_SALTS_PER_PARTITION * shuffle_partitions(df)))
    )


def _assign_salt(n_salts: Column, vary_with: Sequence[str] = ()) -> Column:
    # Unlike a row hash, the partition ID spreads duplicate rows across salts; unlike a random number, it is stable
    # across task retries.
    source = (
        xxhash64(spark_partition_id(), *vary_with)
        if vary_with
        else spark_partition_id()
    )
    return pmod(source, n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))
