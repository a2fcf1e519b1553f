"""The shop's input tables, each stored as ``<name>.parquet`` (a file or directory) under one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

ColumnOrName = Column | str

REVIEW_COLUMNS = ["product_id", "user_id", "rating", "ts"]
REVIEW_SCHEMA = "product_id string, user_id string, rating double, ts bigint"

SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_lines": "file_name string, line string",
    "review_uploads": "line_id bigint, file_name string, received_at timestamp, line string",
    "review_feed": f"event_id bigint, {REVIEW_SCHEMA}, arrived_at timestamp",
    "review_changes": f"change_id bigint, change_type string, {REVIEW_SCHEMA}",
    "product_catalog": "product_id string, category string, brand string, title string",
    "reviewer_labels": "user_id string, is_shill boolean, checked_at timestamp",
    "community_members": "membership_id bigint, user_id string, community string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def as_reviews(
    df: DataFrame,
    product: ColumnOrName,
    user: ColumnOrName,
    rating: ColumnOrName,
    ts: ColumnOrName | None = None,
) -> DataFrame:
    """Map columns or expressions of any (item, rater, score) table to the review schema. ``ts`` is epoch seconds."""
    selected_df = df.select(
        product, user, rating, lit(None) if ts is None else ts
    ).toDF(*REVIEW_COLUMNS)
    return selected_df.select(
        *[
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(REVIEW_SCHEMA)
        ]
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )
