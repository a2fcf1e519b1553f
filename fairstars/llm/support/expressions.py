"""Column expressions over documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seeds``, so task retries are deterministic."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference inside a higher-order array function.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def case_when(
    kind: Column, cases: dict[tuple[str, ...], Column], otherwise: Column
) -> Column:
    """Select the expression in ``cases`` that matches the row's ``kind``. Other branches are not evaluated."""
    return coalesce(
        *[when(kind.isin(*kinds), value) for kinds, value in cases.items()], otherwise
    )
