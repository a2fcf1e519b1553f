"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the columns of the ``documents`` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fairstars.llm import jaccard, quality, queries
from fairstars.llm.support.steps import materialize
from fairstars.session import build_session


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality documents using quality rules and a classifier trained on the labelled documents."""
    model = quality.train_quality_model(
        docs, queries.read_table(spark, data_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return jaccard.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values and recompute ``n_chars``."""
    return (
        queries.with_surrogates(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return queries.weighted_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ``ids`` ending with the EOS id, with a round-trip decoding check."""
    return queries.audited_pieces(docs)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
