"""Column expressions for validating and applying change log records (upserts and deletes)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fairstars.functions.validity import has_ids, is_finite


def is_upsert() -> Column:
    return _has_type("upsert")


def change_rejection_reason() -> Column:
    """Return ``missing_id``, ``missing_ts``, ``bad_rating`` or ``unknown_type``, or null if the change is valid."""
    return (
        when(~has_ids(), "missing_id")
        .when(col("ts").isNull(), "missing_ts")
        .when(is_upsert() & ~is_finite(), "bad_rating")
        .when(is_upsert() | _has_type("delete"), None)
        .otherwise("unknown_type")
    )


def rating_after_change() -> Column:
    """Return the rating after a valid change: the new rating for an upsert, or null for a delete."""
    return when(is_upsert(), col("rating"))


def _has_type(change_type: str) -> Column:
    """Match ``change_type`` case-insensitively, using ASCII case folding only."""
    return col("change_type").rlike(rf"(?i)\A{change_type}\z")
