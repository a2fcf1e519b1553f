"""A two-level index that maps URLs to record locations in web archives.

The index has one line per record, containing a key and a JSON location, and is globally sorted. Each task writes its
key range as gzip blocks, ``index/<number>.cdxj.gz``, and a sparse index with the first key and byte range of each
block, ``index/<number>.idx``. A lookup binary-searches the sparse index, fetches a block with a range read and
binary-searches that block. The Parquet table ``index_parts`` stores the first and last key of each partition.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
)

from fairstars.llm.support import files
from fairstars.llm.support.batches import map_rows
from fairstars.llm.support.expressions import bind

PART_SCHEMA = "blocks string, directory string, first_key string, last_key string"
# Skips the optional scheme and user info, then captures the host, port, path and query.
URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(?:www\d*\.)?([^/?#]*?)(?::(?:80|443)|(:\d+))?(?![^/?#])([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style key that sorts a site's pages together.

    For example, ``https://www.Example.com/A?y&x#top`` becomes ``com,example)/a?x&y``. Case, scheme, user info, a
    leading ``www``, ports 80 and 443, the fragment and query parameter order are ignored. Any string is accepted, and
    null is treated as the empty string.
    """

    def build_key(clean_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(clean_url, URL_PATTERN, group) for group in range(1, 5)
        )
        reversed_host = array_join(reverse(split(host, r"\.")), ",")
        sorted_query = when(
            query != "",
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
        )
        return concat_ws(
            "",
            reversed_host,
            port,
            lit(")"),
            when(path == "", "/").otherwise(path),
            sorted_query,
        )

    normalized_url = lower(trim(make_valid_utf8(coalesce(url.cast("string"), lit("")))))
    return bind(regexp_replace(normalized_url, r"[\x00-\x20]", "%20"), build_key)


def write_index(captures: DataFrame, folder: str, lines_per_block: int = 1000) -> None:
    """Write an index for rows of ``key`` (from ``url_key``), ``file``, ``offset`` and ``length``.

    Captures are also sorted by location, so a hot key can span multiple blocks and partitions.
    """
    folder = files.full_uri(captures.sparkSession, folder)

    def write_partition(entries: Iterator[dict]) -> Iterator[tuple]:
        file_names = [
            files.task_file("index", extension) for extension in ("cdxj.gz", "idx")
        ]
        first_key = None
        with files.create(f"{folder}/{file_names[0]}") as blocks_file, files.create(
            f"{folder}/{file_names[1]}"
        ) as index_file:
            while block := list(islice(entries, lines_per_block)):
                first_key, last_key, offset = (
                    first_key or block[0]["key"],
                    block[-1]["key"],
                    blocks_file.tell(),
                )
                lines = "".join(
                    f"{entry['key']} {entry['location']}\n" for entry in block
                )
                length = blocks_file.write(
                    gzip.compress(lines.encode(), compresslevel=6, mtime=0)
                )
                index_file.write(f"{block[0]['key']} {offset} {length}\n".encode())
        yield *file_names, first_key, last_key

    location = to_json(struct("file", "offset", "length")).alias("location")
    entries = captures.orderBy("key", "file", "offset").select("key", location)
    map_rows(entries, write_partition, PART_SCHEMA).write.parquet(
        f"{folder}/index_parts"
    )


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Return one row of ``key``, ``file``, ``offset`` and ``length`` per capture of the given ``url`` values.

    Only the partition key ranges, one per task that wrote the index, are collected to the driver. Each partition is
    searched by one task in key order, so a block is read at most once. URLs with no captures produce no rows.
    """
    spark = urls.sparkSession
    folder = files.full_uri(spark, folder)
    partitions = sorted(
        spark.read.schema(PART_SCHEMA).parquet(f"{folder}/index_parts").collect()
    )
    first_keys = [partition.first_key for partition in partitions]
    last_keys = [partition.last_key for partition in partitions]

    def route_to_partitions(lookups: Iterator[dict]) -> Iterator[tuple]:
        for key in map(itemgetter("key"), lookups):
            for partition_id in range(
                bisect_left(last_keys, key), bisect_right(first_keys, key)
            ):
                yield partition_id, key

    def search_partitions(lookups: Iterator[dict]) -> Iterator[tuple]:
        for partition, partition_lookups in groupby(
            lookups, lambda lookup: partitions[lookup["part"]]
        ):
            with files.open_file(f"{folder}/{partition.directory}") as index_file:
                sparse_index = _fields(index_file.read())
            with files.open_file(f"{folder}/{partition.blocks}") as blocks_file:
                yield from _search_part(
                    map(itemgetter("key"), partition_lookups), sparse_index, blocks_file
                )

    routed_keys = map_rows(
        urls.select(url_key(col("url")).alias("key")).distinct(),
        route_to_partitions,
        "part int, key string",
    )
    sorted_keys = routed_keys.repartitionById(
        max(len(partitions), 1), "part"
    ).sortWithinPartitions("part", "key")
    matches = map_rows(sorted_keys, search_partitions, "key string, location string")
    return matches.withColumn(
        "location", from_json("location", files.LOCATION_SCHEMA)
    ).select("key", "location.*")


def _fields(data: bytes) -> list[list[str]]:
    return [line.split(" ") for line in data.decode().split("\n")[:-1]]


def _search_part(
    keys: Iterator[str], sparse_index: list[list[str]], blocks_file: pa.NativeFile
) -> Iterator[list[str]]:
    @lru_cache(maxsize=2)
    def read_block(block_id: int) -> list[list[str]]:
        _, offset, length = sparse_index[block_id]
        return _fields(gzip.decompress(blocks_file.read_at(int(length), int(offset))))

    def find_key_bounds(entries: list[list[str]], key: str) -> tuple[int, int]:
        return bisect_left(entries, key, key=itemgetter(0)), bisect_right(
            entries, key, key=itemgetter(0)
        )

    for key in keys:
        start, stop = find_key_bounds(sparse_index, key)
        # Also search the preceding block, which may end with the first entries for this key.
        for entries in map(read_block, range(max(start - 1, 0), stop)):
            yield from entries[slice(*find_key_bounds(entries, key))]
