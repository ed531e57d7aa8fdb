"""Write pages to WARC files, deduplicated with revisit records, and look them up by URL.

    <location>/records/*.warc.gz    the records
    <location>/index/               the capture index

Tasks write files in parallel, and each task attempt uses unique file names. Only files from
successful attempts are indexed, so a lost executor can leave an orphaned file but never causes
a missing or duplicate capture.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sha2, struct

from spendcast.llm.capture_index import find_captures, surt_key, write_index
from spendcast.llm.corpus import text_or_empty
from spendcast.llm.joins import join_groups, materialize_with_join_hint
from spendcast.llm.shared_files import (
    new_file,
    open_file,
    qualify_path,
    unique_file_name,
)
from spendcast.llm.tasks import map_rows
from spendcast.llm.warc_records import Page, decode_record, encode_record
from spendcast.sources import folders
from spendcast.sources.scratch import ScratchWorkspace, workspace

UNKNOWN_URL = "about:blank"

_RECORD_LOCATION_SCHEMA = "url string, filename string, offset long, length long"
_HEADERS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
_SEGMENT_BYTES = 2**20


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive stored in a directory accessible to all executors."""

    location: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 2**30,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per ``page_id, url, html`` row to a new archive and build its index.

        Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id is
        stored as a response and the others as revisits. Files roll over at ``file_bytes``.

        Null html becomes an empty payload and a null URL becomes ``about:blank``. Null ids sort
        lowest. Duplicate rows each get a record, and rows tied for the largest id are all
        responses. Empty input produces an empty archive. Other columns are ignored.
        """
        spark = pages.sparkSession
        root = qualify_path(spark, self.location)
        if folders.exists(spark, f"{root}/index/shards"):
            raise FileExistsError(f"There is an archive at {self.location} already")
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first_row in rows:
                filename = unique_file_name(".warc.gz")
                with new_file(f"{root}/records", filename) as file:
                    for page_id, url, payload, *original_fields in chain(
                        [first_row], rows
                    ):
                        original = (
                            None
                            if original_fields[0] is None
                            else Page(*original_fields)
                        )
                        gzip_member = encode_record(
                            Page(page_id, url), payload, warc_date, original
                        )
                        yield url, filename, file.tell(), file.write(gzip_member)
                        if file.tell() >= file_bytes:
                            break

        payload = text_or_empty("html").cast("binary").alias("payload")
        pages = pages.select(
            col("page_id").cast("long"), _url_or_default().alias("url"), payload
        )
        with workspace(spark, "web-archive") as scratch:
            records = _with_revisit_targets(pages, min_revisit_bytes, scratch)
            record_locations = map_rows(
                records, write_partition, _RECORD_LOCATION_SCHEMA
            )
            captures = record_locations.withColumn("key", surt_key(col("url"))).drop(
                "url"
            )
            write_index(
                scratch.store(captures, "captures"), f"{root}/index", block_lines
            )

    def find(self, urls: DataFrame, prefix: bool = False) -> DataFrame:
        """Look up the record locations for each ``url``; with ``prefix``, match by URL prefix."""
        keys = urls.select(surt_key(_url_or_default()).alias("key"))
        return find_captures(
            keys, f"{qualify_path(urls.sparkSession, self.location)}/index", prefix
        )

    def read(self, captures: DataFrame, payloads: bool = True) -> DataFrame:
        """Read the given captures by byte range and verify each payload against its digest.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page whose response holds
        a revisit's payload), ``payload_bytes``, ``payload_digest`` and, optionally, ``payload``.
        """
        records_dir = f"{qualify_path(captures.sparkSession, self.location)}/records"

        def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for filename, byte_ranges in groupby(rows, itemgetter(0)):
                with open_file(records_dir, filename) as file:
                    for _, offset, length in byte_ranges:
                        record = decode_record(file.read_at(length, offset))
                        yield tuple(record) if payloads else record[:-1]

        # Location rows are small but expand to large records, so Spark must not coalesce partitions.
        num_partitions = int(
            captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        record_locations = (
            captures.select("filename", "offset", "length")
            .repartition(
                num_partitions, "filename", floor(col("offset") / _SEGMENT_BYTES)
            )
            .sortWithinPartitions("filename", "offset")
        )
        return map_rows(
            record_locations,
            read_partition,
            f"{_HEADERS_SCHEMA}, payload binary" if payloads else _HEADERS_SCHEMA,
        )


def _url_or_default() -> Column:
    return coalesce("url", lit(UNKNOWN_URL))


def _with_revisit_targets(
    pages: DataFrame, min_bytes: int, scratch: ScratchWorkspace
) -> DataFrame:
    """Add the original page's id and URL to each revisit. Groups digests rather than full pages."""
    digest = sha2("payload", 256)
    eligible = pages.filter(F.length("payload") >= min_bytes)
    digests = scratch.store(
        eligible.select("page_id", "url", digest.alias("digest")), "digests"
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("size")
        )
        .filter(col("size") > 1)
    )
    revisits = materialize_with_join_hint(
        join_groups(
            digests, scratch.store(duplicate_groups, "shared"), "digest", "page_id"
        )
        .filter(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(col("page_id").alias("revisit_id"), "digest", "original")
        .distinct(),
        "revisits",
    )
    is_revisit = col("page_id").eqNullSafe(col("revisit_id")) & (
        digest == col("digest")
    )
    return pages.join(revisits, is_revisit, "left").select(
        *pages.columns,
        col("original.page_id").alias("original_id"),
        col("original.url").alias("original_url"),
    )
