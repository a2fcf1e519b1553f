"""Validation predicates for review rows.

Ids are compared exactly and may be empty. Rows are never deduplicated, because that would change the means.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col

LOWEST_RATING = 1
HIGHEST_RATING = 5
STARS = tuple(range(LOWEST_RATING, HIGHEST_RATING + 1))

# Valid timestamp range in epoch seconds (1990 to 2099). Excludes sentinel values such as 0 and millisecond timestamps.
EARLIEST_TS = 631_152_000
LATEST_TS = 4_102_444_799


def has_ids() -> Column:
    return col("product_id").isNotNull() & col("user_id").isNotNull()


def is_rated() -> Column:
    """Check that both ids and the rating are non-null. The rating may be NaN or infinite."""
    return has_ids() & col("rating").isNotNull()


def is_finite() -> Column:
    """Check that both ids are non-null and the rating is finite. It may be outside the rating scale."""
    return is_rated() & (col("rating") > -math.inf) & (col("rating") < math.inf)


def is_on_scale() -> Column:
    """Check that both ids are non-null and the rating is between 1 and 5 inclusive."""
    return is_rated() & col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def has_plausible_time() -> Column:
    return col("ts").between(EARLIEST_TS, LATEST_TS)


def has_valid_rating_and_time() -> Column:
    """Check that both ids are non-null, the rating is finite and the timestamp is in the years 1990 to 2099."""
    return is_finite() & has_plausible_time()
