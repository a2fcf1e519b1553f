"""Store a tokenized corpus as grammar-compressed binary files that support random access to any token range.

The token ids of all documents form one stream in ``doc_id`` order, split at document boundaries into size-bounded
shards, each with its own Re-Pair grammar. Each task writes its shards sequentially to ``shards/<number>.repair``. The
Parquet table ``manifest`` records each shard's location, document range and start offset in the stream.

A shard consists of the magic bytes and seven arrays: the doc ids, the token count of each document, and the five arrays
of its ``Grammar``. Each array is stored as a three-character NumPy dtype, a 64-bit count and the values, all
little-endian.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from fairstars.llm.grammar import Grammar
from fairstars.llm.support import files
from fairstars.llm.support.batches import Batches, map_batches, merge_batches
from fairstars.llm.support.expressions import doc_id, sanitize_text
from fairstars.llm.support.steps import materialize
from fairstars.llm.support.words import segment_bounds
from fairstars.llm.tokenizing import load_encoder
from fairstars.operators.ordering import with_exclusive_prefix_sums

MAGIC = b"REPAIR01"
ARRAY_HEADER = struct.Struct("<3sQ")
SHARD_SCHEMA = (
    f"{files.LOCATION_SCHEMA}, first_doc_id long, last_doc_id long, n_tokens long"
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 18,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the token ids to ``path``, which must be missing or empty.

    ``tokenizer_file`` is a ``tokenizers`` file readable by all executors. A shard is closed after the document that
    brings it to ``shard_tokens``, so long texts are never split. Larger shards compress slightly better, while smaller
    ones are faster to build and to seek into.

    A null or empty text is stored as just ``eos_id``. Duplicate rows are preserved, rows with the same ``doc_id`` are
    ordered by text hash, and null ids sort last. Empty input produces an empty store.
    """
    if eos_id < 0 or shard_tokens < 1:
        raise ValueError(
            f"need an end id of at least 0 and shards of at least 1 id, got {eos_id} and {shard_tokens}"
        )
    path = files.require_empty_folder(docs.sparkSession, path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = load_encoder(tokenizer_file).encode(batch["text"], [eos_id])
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})

    def write_shards(batches: Batches) -> Batches:
        file_name = files.task_file("shards", "repair")
        with files.create(f"{path}/{file_name}") as stream:
            for shard in _split_into_shards(
                map(encode_batch, merge_batches(batches)), shard_tokens
            ):
                doc_ids, token_ids = (
                    shard["doc_id"].drop_null().to_numpy(),
                    shard["ids"],
                )
                sizes, offset = token_ids.value_lengths().to_numpy(), stream.tell()
                length = stream.write(
                    _pack([doc_ids, sizes, *Grammar.of(token_ids.flatten().to_numpy())])
                )
                metadata = [
                    offset,
                    length,
                    min(doc_ids, default=None),
                    max(doc_ids, default=None),
                    sizes.sum(),
                ]
                columns = [
                    pa.array([file_name]),
                    *[pa.array([value], pa.int64()) for value in metadata],
                ]
                yield pa.record_batch(
                    columns,
                    [
                        "file",
                        "offset",
                        "length",
                        "first_doc_id",
                        "last_doc_id",
                        "n_tokens",
                    ],
                )

    keyed_docs = docs.select(doc_id(), sanitize_text(), xxhash64("text").alias("tie"))
    sorted_docs = keyed_docs.orderBy(asc_nulls_last("doc_id"), "tie")
    shards = materialize(
        map_batches(sorted_docs, write_shards, SHARD_SCHEMA)
    ).withColumn("stream", lit(0))
    manifest = with_exclusive_prefix_sums(
        shards, ["stream"], ["file", "offset"], {"start": col("n_tokens")}
    )
    manifest.drop("stream").write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its location, first and last ``doc_id``, ``n_tokens`` and ``start`` offset."""
    return spark.read.schema(f"{SHARD_SCHEMA}, start long").parquet(f"{path}/manifest")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Read all stored documents, or those in the ``doc_ids`` range, expanding only the grammar symbols that cover them.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens``, and the token
    ``ids`` packed as little-endian unsigned 32-bit integers.
    """
    path, shards = files.full_uri(spark, path), read_manifest(spark, path)
    if doc_ids is not None:
        if doc_ids.step != 1:
            raise ValueError(f"the ids must be consecutive, got {doc_ids}")
        shards = shards.filter(
            (col("last_doc_id") >= doc_ids.start) & (col("first_doc_id") < doc_ids.stop)
        )

    def read_shards(batches: Batches) -> Batches:
        for shard, content in files.read_ranges(
            path, (row for batch in batches for row in batch.to_pylist())
        ):
            non_null_doc_ids, sizes, *grammar = _unpack(content)
            start, stop = 0, len(sizes)
            if doc_ids is not None:
                start, stop = np.searchsorted(
                    non_null_doc_ids, [doc_ids.start, doc_ids.stop]
                )
            if start >= stop:
                continue
            bounds = segment_bounds(sizes)[start : stop + 1]
            token_ids = Grammar(*grammar).expand(bounds[0], bounds[-1]).astype("<u4")
            all_doc_ids = pa.concat_arrays(
                [
                    pa.array(non_null_doc_ids),
                    pa.nulls(len(sizes) - len(non_null_doc_ids), pa.int64()),
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": all_doc_ids[start:stop],
                    "start": shard["start"] + bounds[:-1],
                    "n_tokens": sizes[start:stop],
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(token_ids, bounds[1:-1] - bounds[0])
                    ],
                }
            )

    # The manifest is tiny relative to the data it references, so base the partition count on the number of files.
    n_partitions = max(shards.select("file").distinct().count(), 1)
    partitioned_shards = shards.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    return map_batches(
        partitioned_shards,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _split_into_shards(encoded_batches: Batches, shard_tokens: int) -> Batches:
    buffer, remaining_tokens = [], shard_tokens
    for batch in encoded_batches:
        while batch.num_rows:
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                np.searchsorted(end_offsets, remaining_tokens) + 1, batch.num_rows
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - end_offsets[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(arrays: Sequence[np.ndarray]) -> bytes:
    parts = [MAGIC]
    for values in arrays:
        min_dtype = (
            np.dtype(np.int64)
            if values.min(initial=0) < 0
            else np.min_scalar_type(values.max(initial=0))
        )
        downcast = values.astype(min_dtype.newbyteorder("<"))
        parts += [
            ARRAY_HEADER.pack(downcast.dtype.str.encode(), len(downcast)),
            downcast.tobytes(),
        ]
    return b"".join(parts)


def _unpack(content: bytes) -> Iterator[np.ndarray]:
    if not content.startswith(MAGIC):
        raise ValueError(
            "the manifest points to something that is not a shard of token ids"
        )
    offset = len(MAGIC)
    while offset < len(content):
        dtype, count = ARRAY_HEADER.unpack_from(content, offset)
        values = np.frombuffer(
            content, dtype.decode(), count, offset + ARRAY_HEADER.size
        )
        offset += ARRAY_HEADER.size + values.nbytes
        yield values.astype(np.int64)
