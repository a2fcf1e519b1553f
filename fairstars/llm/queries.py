"""Predefined queries that run each corpus operator on a full table with its production settings.

Each query takes ``(spark, data_dir)``. When an operator's output is large, the query returns sizes and checksums
instead, which can be used to audit the run. Files are written to a new directory under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from fairstars.llm import (
    jaccard,
    mixing,
    pieces,
    quality,
    sharding,
    surrogates,
    token_store,
    warc,
)
from fairstars.llm.capture_index import find_captures
from fairstars.llm.permutation_index import build_index
from fairstars.llm.support.expressions import sanitize_text
from fairstars.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 20
QUERY_STRIDE = 20
# Spark redacts config values in its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.fairstars.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grammar_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as Re-Pair grammars, then read them back and checksum each document."""
    path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(WORD_TOKENIZER),
        END_ID,
    )
    tokens = token_store.read_tokens(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC files, then look up every URL in the index and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    path = new_scratch_path(spark, "warc")
    warc.write_archives(pages, path)
    return warc.read_records(find_captures(pages, path), path).drop("payload")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with SentencePiece, returning checksums of the ids and the decoded text."""
    return audited_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to shards balanced by byte size, co-locating identical texts."""
    text = sanitize_text()
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"),
        SHARDS,
        group=text,
        size=octet_length(text) + 1,
        keep=["doc_id", crc32(text.cast("binary")).alias("text_crc32")],
    )
    # Always null: size-based balancing does not define a document's assignment after a shard is added.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with Jaccard similarity >= 0.8."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents")).classes()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII and credentials pseudonymized, along with the positions of the replacements."""
    return with_surrogates(read_table(spark, data_dir, "documents")).report()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when sources are weighted 5, 2 and 1 round-robin."""
    return weighted_mix(read_table(spark, data_dir, "documents")).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and score it with a classifier trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess_quality(
        docs, quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def audited_pieces(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count and SHA-256 checksums of the ids and the decoded text."""
    return pieces.encode_pieces(docs, tokenizer_file(PIECE_MODEL), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def with_surrogates(docs: DataFrame) -> surrogates.PseudonymizedDocs:
    """Pseudonymize PII, using the secret key from the session config if one is set."""
    return surrogates.replace_entities(
        docs, docs.sparkSession.conf.get(SURROGATE_KEY_SETTING, None)
    )


def weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix the same size as the corpus, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
