"""Numeric column expressions for ratings and scores."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count_if,
    from_json,
    get,
    lit,
    printf,
    regexp_replace,
    sequence,
    transform,
    when,
)

from fairstars.functions.validity import HIGHEST_RATING, LOWEST_RATING, STARS


def clamp_to_scale(rating: Column) -> Column:
    """Clamp a rating to the range 1 to 5, preserving nulls."""
    return (
        when(rating < LOWEST_RATING, float(LOWEST_RATING))
        .when(rating > HIGHEST_RATING, float(HIGHEST_RATING))
        .otherwise(rating)
    )


def round_for_ranking(value: Column) -> Column:
    """Round to 9 decimal places so that floating-point summation order does not affect rankings."""
    return F.round(value, 9)


def star_counts(rating: Column) -> Column:
    """Aggregate ratings into a histogram array with the counts that round down to 1, 2, 3, 4 and 5."""
    return array(*[count_if((rating >= star) & (rating < star + 1)) for star in STARS])


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate ``value`` into a weighted mean. Weights must be positive."""
    return F.sum(value * weight) / F.sum(weight)


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant array, passing it to the JVM in one call where ``lit`` would make one per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def shortest_decimal(value: Column, data_type: str = "double") -> Column:
    """Format a ``double`` or ``float`` as its shortest round-trip string, such as ``2.0``, ``5.0E-4`` or ``NaN``.

    A plain cast does this except in scientific notation, where Java before version 19 may print extra digits:
    2e23 becomes ``1.9999999999999998E23``. In that case, the lowest precision that round-trips is used.
    """
    text = value.cast("string")
    candidates = transform(
        sequence(lit(1), lit(16)),
        lambda precision: printf(
            concat(lit("%."), precision.cast("string"), lit("E")), value.cast("double")
        ),
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast(data_type) == value), 0
    )
    return when(
        text.contains("E"), regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(text)
