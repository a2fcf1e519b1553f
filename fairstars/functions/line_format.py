"""Parsing and serialization of the review line format, ``product_id,user_id,rating,ts``.

The format is not CSV: every comma is a delimiter, quotes are literal characters, empty ids are valid, and anything
after the fourth field is ignored. Spark's casts are more permissive than the format (accepting ``inf`` or a padded
timestamp), so each numeric field is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, split, when

from fairstars.functions.validity import is_rated

# Valid numeric formats. Ratings allow surrounding whitespace and a float or double suffix; timestamps allow neither.
DECIMAL_RATING_PATTERN = (
    r"\A\s*[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?[fFdD]?\s*\z"
)
NON_FINITE_RATING_PATTERN = r"\A\s*[+-]?(NaN|Infinity)\s*\z"
TIMESTAMP_PATTERN = r"\A[+-]?[0-9]++\z"


def split_fields(line: Column) -> Column:
    """Split a line into its four fields, followed by any unsplit remainder."""
    return split(line, ",", 5)


def parse_rating(text: Column, allow_non_finite: bool) -> Column:
    """Parse a rating as a double, returning null if it is malformed."""
    is_valid = text.rlike(DECIMAL_RATING_PATTERN)
    if allow_non_finite:
        is_valid = is_valid | text.rlike(NON_FINITE_RATING_PATTERN)
    return when(is_valid, text.try_cast("double"))


def parse_ts(text: Column) -> Column:
    """Parse a timestamp as a bigint, returning null if it is malformed or overflows."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("bigint"))


def is_line_serializable() -> Column:
    """Check that all four fields are non-null and neither id contains a field or line delimiter."""
    return (
        is_rated()
        & col("ts").isNotNull()
        & ~concat("product_id", "user_id").rlike(r"[,\r\n]")
    )


def format_review() -> Column:
    """Serialize a review as a line. The review must satisfy ``is_line_serializable``."""
    return concat_ws(
        ",",
        "product_id",
        "user_id",
        col("rating").cast("string"),
        col("ts").cast("string"),
    )
