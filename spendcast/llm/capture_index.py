"""Two-level index that maps URLs to record locations in web archives.

Captures are sorted by SURT (reversed-host) key and range-partitioned into shards. Each shard is a
file of gzip-compressed blocks of index lines, plus a sparse block index with one line per block.
A lookup binary-searches the shards, then the block index, and reads only the blocks that may
contain the key. The captures of a very common URL can span multiple blocks or shards.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from spendcast.llm.shared_files import new_file, open_file, unique_file_name
from spendcast.llm.tasks import map_rows

CAPTURE_SCHEMA = "key string, filename string, offset long, length long"
# Cap the shard count because every lookup task receives the key ranges of all shards.
MAX_SHARDS = 4096

_SHARD_SCHEMA = "first_key string, last_key string, shard string"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_MAX_UNICODE_CHAR = "\U0010ffff"


def surt_key(url: Column) -> Column:
    """Canonicalize a URL as a SURT key, so that a domain and its subdomains sort together.

    For example, ``http://www.Example.com/a?z=1&b=2#top`` becomes ``com,example)/a?b=2&z=1``.
    Scheme, credentials, default ports, case, a trailing slash, query parameter order and the
    fragment are ignored.
    """
    normalized_url = regexp_replace(lower(trim(url)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query != "", concat(lit("?"), sorted_query)).otherwise(""),
    )


def write_index(
    captures_df: DataFrame, index_dir: str, lines_per_block: int = 1000
) -> None:
    """Index materialized ``CAPTURE_SCHEMA`` rows; writing the shard manifest commits the index."""
    spark = captures_df.sparkSession
    n_shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS)

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks = iter(lambda: list(islice(rows, lines_per_block)), [])
        if not (first_block := next(blocks, None)):
            return
        shard, block_index = unique_file_name(""), []
        with new_file(index_dir, f"{shard}.cdx.gz") as file:
            for block in chain([first_block], blocks):
                compressed = gzip.compress(_encode_lines(block), 6, mtime=0)
                block_index.append(
                    (block[0][0], block[-1][0], file.tell(), len(compressed))
                )
                file.write(compressed)
        with new_file(index_dir, f"{shard}.idx") as file:
            file.write(_encode_lines(block_index))
        yield block_index[0][0], block_index[-1][1], shard

    sort_columns = ["key", "filename", "offset"]
    sorted_df = captures_df.repartitionByRange(
        n_shards, *sort_columns
    ).sortWithinPartitions(sort_columns)
    shards_df = map_rows(
        sorted_df.select(*sort_columns, "length"), write_shard, _SHARD_SCHEMA
    )
    shards_df.write.parquet(f"{index_dir}/shards")


def find_captures(
    keys_df: DataFrame, index_dir: str, prefix: bool = False
) -> DataFrame:
    """Return the ``CAPTURE_SCHEMA`` rows matching each distinct ``key``, exactly or by prefix."""
    spark = keys_df.sparkSession
    shard_rows = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards").collect()
    )
    shards = sorted(map(tuple, shard_rows))
    upper_suffix = _MAX_UNICODE_CHAR if prefix else ""

    def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key,) in rows:
            yield from (
                (shard, key)
                for _, _, shard in _find_overlapping_entries(
                    shards, key, key + upper_suffix
                )
            )

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, lookups in groupby(rows, itemgetter(0)):
            with open_file(index_dir, f"{shard}.idx") as file:
                block_index = _decode_lines(file.read())
            with open_file(index_dir, f"{shard}.cdx.gz") as file:
                yield from search_shard(
                    file, block_index, ((key, key + upper_suffix) for _, key in lookups)
                )

    routed_df = map_rows(
        keys_df.select("key").dropna().distinct(),
        route_to_shards,
        "shard string, key string",
    )
    # A single key can match an entire shard, so repartition to spread the shards across tasks.
    partitioned_df = routed_df.repartition(
        len(shards) or 1, "shard"
    ).sortWithinPartitions("shard", "key")
    captures_df = map_rows(partitioned_df, search_partition, CAPTURE_SCHEMA)
    return captures_df.distinct() if prefix else captures_df


def search_shard(
    file: pa.NativeFile,
    block_index: Sequence[Sequence[str]],
    key_ranges: Iterable[tuple[str, str]],
) -> Iterator[tuple]:
    """Yield the captures in each key range. With sorted ranges, each block is read about once."""

    @lru_cache(maxsize=2)
    def read_block(offset: str, length: str) -> list[list[str]]:
        return _decode_lines(gzip.decompress(file.read_at(int(length), int(offset))))

    for low, high in key_ranges:
        for _, _, *block_location in _find_overlapping_entries(block_index, low, high):
            for key, filename, offset, length in _find_overlapping_entries(
                read_block(*block_location), low, high, 0
            ):
                yield key, filename, int(offset), int(length)


def _find_overlapping_entries(
    entries: Sequence, low: str, high: str, last_key_field: int = 1
) -> Sequence:
    """Binary-search sorted entries for those whose key range overlaps ``[low, high]``.

    An entry's first key is in field 0 and its last key is in field ``last_key_field``.
    """
    start = bisect_left(entries, low, key=itemgetter(last_key_field))
    return entries[start : bisect_right(entries, high, key=itemgetter(0))]


def _encode_lines(entries: Iterable[Sequence]) -> bytes:
    return "".join(" ".join(map(str, entry)) + "\n" for entry in entries).encode()


def _decode_lines(content: bytes) -> list[list[str]]:
    return [line.split(" ") for line in content.decode().split("\n")[:-1]]
