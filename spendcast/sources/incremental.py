"""Incrementally updated tables, stored as plain partitioned Parquet directories.

    append      <path>/batch_id=N/              the union of all batches
    upsert      <path>/version=N/batch_id=M/    the latest row per key in the latest version

Each directory is committed atomically (see ``folders``). Batch IDs and version numbers make writes
idempotent and allow time travel. A table supports only one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from spendcast.sources import folders
from spendcast.sources.tables import (
    VERSION_COLUMN,
    create_empty_df,
    new_version,
    read_file_stream,
    list_table_versions,
    get_version_path,
    write_files,
)

BATCH_ID = "batch_id"


class StagedBatch(NamedTuple):
    """A batch that has been written to staging but not yet committed."""

    batch_id: int
    path: str


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with atomic, idempotent batch writes."""

    spark: SparkSession
    path: str
    schema: str
    batch_column: str = BATCH_ID

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return folders.list_partition_values(self.spark, self.path, self.batch_column)

    def check_location(self) -> None:
        """Raise ``ValueError`` if the path contains data outside this table's partition layout."""
        folders.require_partition_layout(self.spark, self.path, self.batch_column)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return folders.exists(self.spark, f"{self.path}/{self._folder(batch_id)}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as one batch. Does nothing if ``batch_id`` is already committed."""
        if not self.holds(batch_id):
            with folders.atomic_folder(
                self.spark, self.path, self._folder(batch_id)
            ) as staging_path:
                write_files(df.drop(self.batch_column), staging_path)
                self.before_commit(batch_id)

    def before_commit(self, batch_id: int) -> None:
        """Hook called by ``write`` after a batch is staged and before it is committed."""

    def stage(self, df: DataFrame) -> list[StagedBatch]:
        """Stage all uncommitted batches of ``df`` in one pass and return them for ``commit``."""
        self.check_location()
        staging_path = folders.new_staging_path(self.path)
        pending_df = df.filter(~col(self.batch_column).isin(self.batch_ids()))
        write_files(pending_df, staging_path, [self.batch_column])
        batch_ids = folders.list_partition_values(
            self.spark, staging_path, self.batch_column
        )
        return [
            StagedBatch(batch_id, f"{staging_path}/{self._folder(batch_id)}")
            for batch_id in batch_ids
        ]

    def commit(self, batch: StagedBatch) -> None:
        """Atomically commit a staged batch to the table."""
        target_path = f"{self.path}/{self._folder(batch.batch_id)}"
        folders.commit_staged_directory(self.spark, batch.path, target_path)

    def write_each(self, df: DataFrame) -> None:
        """Split ``df`` by its batch column and append the batches in ascending order."""
        for batch in self.stage(df):
            self.commit(batch)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed batches, unaffected by later appends."""
        if not self.batch_ids():
            return create_empty_df(self.spark, self._numbered_schema)
        return self.spark.read.schema(self._numbered_schema).parquet(self.path)

    def read_as_of(self, batch_id: int) -> DataFrame:
        """Read the table as of ``batch_id``, inclusive. Partition pruning skips later batches."""
        return self.read().filter(col(self.batch_column) <= batch_id)

    def read_evolving(self) -> DataFrame:
        """Read with the declared and stored schemas merged, filling missing columns with nulls."""
        if not self.batch_ids():
            return self.read()
        stored_df = self.spark.read.option("mergeSchema", "true").parquet(self.path)
        empty_df = create_empty_df(self.spark, self._numbered_schema)
        return empty_df.unionByName(stored_df, allowMissingColumns=True)

    def newest_columns(self) -> list[str]:
        """Return the latest batch's column names, or an empty list if there are no batches."""
        batch_ids = self.batch_ids()
        if not batch_ids:
            return []
        return self.spark.read.parquet(
            f"{self.path}/{self._folder(batch_ids[-1])}"
        ).columns

    def stream(self) -> DataFrame:
        """Stream existing and future batches, never splitting one across micro-batches."""
        folders.ensure_directory(self.spark, self.path)
        return read_file_stream(self.spark, self.path, self._numbered_schema)

    @property
    def _numbered_schema(self) -> str:
        return f"{self.schema}, {self.batch_column} int"

    def _folder(self, batch_id: int) -> str:
        return f"{self.batch_column}={batch_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, upserted in ascending batch ID order.

    Each batch stores only changed rows, so its write cost is independent of table size. After
    ``max_batches`` batches, the table is compacted into a new version to keep reads fast.
    ``additive`` columns store increments that are summed on read, so a batch can update them
    without reading the table.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    max_batches: int = 16
    additive: tuple[str, ...] = ()

    def batch_ids(self) -> list[int]:
        """Return the applied batch IDs across all versions, in ascending order."""
        change_logs = map(self._changes, list_table_versions(self.spark, self.path))
        return sorted(
            {
                batch_id
                for change_log in change_logs
                for batch_id in change_log.batch_ids()
            }
        )

    def check_location(self) -> None:
        """Raise ``ValueError`` if the path contains data outside this table's partition layout."""
        folders.require_partition_layout(self.spark, self.path, VERSION_COLUMN)
        self._changes().check_location()

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been applied. Avoids listing old versions for recent IDs."""
        recent_batch_ids = self._changes().batch_ids()
        return batch_id in (
            self.batch_ids()
            if recent_batch_ids and batch_id < recent_batch_ids[0]
            else recent_batch_ids
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch is already applied."""
        if not self.holds(batch_id):
            with self._next_change(batch_id) as change_log:
                change_log.write(df, batch_id)

    def write_each(self, df: DataFrame) -> None:
        """Split ``df`` by ``batch_id`` and upsert the new batches in ascending order."""
        self.check_location()
        for batch in self._changes().stage(df):
            with self._next_change(batch.batch_id) as change_log:
                change_log.commit(batch)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        change_log = self._changes()
        df = change_log.read()
        columns = [name for name in df.columns if name != BATCH_ID]
        if len(change_log.batch_ids()) > 1:
            agg_exprs = [
                (
                    F.sum(name) if name in self.additive else max_by(name, BATCH_ID)
                ).alias(name)
                for name in columns
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(*agg_exprs)
        return df.select(columns)

    def _changes(self, version: int | None = None) -> AppendTable:
        version = version or max(list_table_versions(self.spark, self.path), default=1)
        return AppendTable(
            self.spark, get_version_path(self.spark, self.path, version), self.schema
        )

    @contextmanager
    def _next_change(self, batch_id: int) -> Iterator[AppendTable]:
        """Yield the change log for the next batch, then compact if it exceeds ``max_batches``."""
        change_log = self._changes()
        existing_batch_ids = change_log.batch_ids()
        if existing_batch_ids and batch_id <= existing_batch_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} can't follow batch {existing_batch_ids[-1]} in {self.path}"
            )
        yield change_log
        if len(existing_batch_ids) >= self.max_batches:
            with new_version(self.spark, self.path) as staging_path:
                write_files(self.read(), f"{staging_path}/{BATCH_ID}={batch_id}")
