"""Import and export reviews between text files and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from fairstars.functions.line_format import is_line_serializable
from fairstars.sources.scratch import checkpoint
from fairstars.sources.stored import BatchTable
from fairstars.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA
from fairstars.sources.text import (
    ACCEPTED,
    parse_reviews,
    scan_review_lines,
    validate_lines,
    write_review_lines,
)


def load_review_files(
    spark: SparkSession, path: str, table_path: str, load_id: int
) -> DataFrame:
    """Load review text files into a typed table and return the loaded rows. Any malformed line fails the whole load.

    Each ``load_id`` is committed only once, so retries are idempotent.
    """
    table = BatchTable(spark, table_path, REVIEW_SCHEMA)
    table.commit(load_id, parse_reviews(scan_review_lines(spark, path)))
    return table.read_batch(load_id)


def export_reviews(
    reviews: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write reviews as text to ``folder/lines``, and unserializable ones as Parquet to ``folder/set_aside``.

    Neither path may already exist. Returns all rows read back from both outputs, with an ``exported`` flag.
    """
    spark = reviews.sparkSession
    reviews = reviews.select(*REVIEW_COLUMNS)
    write_review_lines(
        reviews.filter(is_line_serializable()), f"{folder}/lines", compression
    )
    reviews.filter(~is_line_serializable()).write.parquet(f"{folder}/set_aside")

    exported = parse_reviews(scan_review_lines(spark, f"{folder}/lines"))
    unserializable = spark.read.schema(REVIEW_SCHEMA).parquet(f"{folder}/set_aside")
    return exported.withColumn("exported", lit(True)).unionByName(
        unserializable.withColumn("exported", lit(False))
    )


class UploadIntake:
    """Ingests uploaded lines, storing parsed reviews in ``accepted`` and raw invalid lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        lineage_schema = "line_id bigint, file_name string"
        self.accepted = BatchTable(
            spark, f"{folder}/accepted", f"{lineage_schema}, {REVIEW_SCHEMA}"
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{lineage_schema}, line string, reason string",
        )

    def route(self, validated: DataFrame) -> list[tuple[BatchTable, DataFrame]]:
        """Split the output of ``validate_lines`` by status into (target table, rows) pairs."""
        is_accepted = col("status") == ACCEPTED
        rejected = validated.filter(~is_accepted).withColumnRenamed("status", "reason")
        return [
            (self.accepted, validated.filter(is_accepted)),
            (self.quarantine, rejected),
        ]

    def ingest(self, uploads: DataFrame) -> None:
        """Append the lines whose ``line_id`` is not yet stored, so retried or resumed runs are idempotent."""
        for table, lines in self.route(checkpoint(validate_lines(uploads))):
            if table.batches():
                lines = checkpoint(lines.join(table.read(), "line_id", "left_anti"))
            if not lines.isEmpty():
                table.append(lines)

    def outcomes(self) -> DataFrame:
        """Return the ``status`` of every stored line, with the parsed review for accepted lines."""
        accepted = self.accepted.read().select(
            "line_id", lit(ACCEPTED).alias("status"), *REVIEW_COLUMNS
        )
        rejected = self.quarantine.read().select(
            "line_id", col("reason").alias("status")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def totals_per_file(self) -> DataFrame:
        """Return the accepted and rejected line counts and the sum of accepted ratings for each file."""
        lines = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            count("rating").alias("n_accepted"),
            count("reason").alias("n_rejected"),
            zeroifnull(F.sum("rating")).alias("rating_sum"),
        )
