"""Review text files: scanning, strict and lenient parsing, and writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    format_string,
    get,
    inline,
    monotonically_increasing_id,
    shiftleft,
    size,
    spark_partition_id,
    struct,
    when,
)

from fairstars.functions import line_format
from fairstars.functions.validity import HIGHEST_RATING, LOWEST_RATING
from fairstars.sources.tables import REVIEW_COLUMNS

ACCEPTED = "accepted"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def scan_review_lines(
    spark: SparkSession, path: str | list[str], with_file_name: bool = False
) -> DataFrame:
    """Read plain or compressed text from files, directories or globs into a ``value`` column, one row per line.

    Directories are searched recursively. LF, CR and CRLF each end a line, and a blank line yields an empty string.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    return (
        lines.select(col("_metadata.file_path").alias("file_name"), "value")
        if with_file_name
        else lines
    )


def _with_typed_fields(
    lines: DataFrame, line_col: str, allow_non_finite: bool
) -> DataFrame:
    """Add ``n_fields`` and the review columns. Missing or unparseable fields become null."""
    fields = col("_fields")
    typed_fields = struct(
        size(fields).alias("n_fields"),
        get(fields, 0).alias("product_id"),
        get(fields, 1).alias("user_id"),
        line_format.parse_rating(get(fields, 2), allow_non_finite).alias("rating"),
        line_format.parse_ts(get(fields, 3)).alias("ts"),
    )
    # A generator blocks predicate pushdown. With a projection, the parsing would be inlined into each downstream filter.
    split_df = lines.withColumn("_fields", line_format.split_fields(col(line_col)))
    return split_df.select(*lines.columns, inline(array(typed_fields)))


def parse_reviews(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Parse lines into typed reviews. A malformed line fails the job and is included in the error message.

    The check is a filter, so downstream column pruning cannot remove it. Ratings and timestamps are not
    range-checked, and ``NaN`` and ``Infinity`` are valid ratings.
    """
    is_well_formed = col("rating").isNotNull() & col("ts").isNotNull()
    error_message = format_string("Malformed review line: '%s'", line_col)
    parsed_df = _with_typed_fields(lines, line_col, allow_non_finite=True)
    return parsed_df.filter(assert_true(is_well_formed, error_message).isNull()).select(
        *REVIEW_COLUMNS
    )


def flag_malformed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add an ``is_malformed`` column that is true for lines that would fail ``parse_reviews``."""
    is_malformed = col("rating").isNull() | col("ts").isNull()
    parsed_df = _with_typed_fields(lines, line_col, allow_non_finite=True)
    return parsed_df.select(*lines.columns, is_malformed.alias("is_malformed"))


def validate_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add a ``status`` to every line and, for accepted lines only, the four typed review columns.

    The status is the first match among ``too_few_fields``, ``bad_rating`` (not a decimal number), ``bad_ts``,
    ``out_of_range`` (a rating below 1 or above 5) and ``accepted``.
    """
    status = (
        when(col("n_fields") < len(REVIEW_COLUMNS), "too_few_fields")
        .when(col("rating").isNull(), "bad_rating")
        .when(col("ts").isNull(), "bad_ts")
        .when(~col("rating").between(LOWEST_RATING, HIGHEST_RATING), "out_of_range")
        .otherwise(ACCEPTED)
    )
    review_cols = [
        when(col("status") == ACCEPTED, col(name)).alias(name)
        for name in REVIEW_COLUMNS
    ]
    parsed_df = _with_typed_fields(lines, line_col, allow_non_finite=False)
    return parsed_df.withColumn("status", status).select(
        *lines.columns, "status", *review_cols
    )


def write_review_lines(
    reviews: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write reviews as text files to a new directory. Each must satisfy ``line_format.is_line_serializable``."""
    line = line_format.format_review()
    # Readers strip a leading byte order mark (BOM), so prepend an extra one if a file's first ID starts with a BOM.
    is_first_row = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    bom_prefix = when(
        is_first_row & col("product_id").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines = reviews.select(concat(bom_prefix, line).alias("value"))
    lines.write.option("maxRecordsPerFile", 0).text(path, compression=compression)
