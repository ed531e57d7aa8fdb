"""Join helpers that bound task memory for large inputs and skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from spendcast.sources import folders
from spendcast.sources.scratch import new_scratch_path, materialize_at

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_FILE_BYTES = 8 * 2**20
MAX_HOT_KEYS = 256
MIN_HOT_ROWS = 1_000


def materialize_with_join_hint(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the narrow side of a join and attach a join hint based on its actual size.

    A small table is broadcast, which avoids shuffling the wide text side. A large one uses a
    shuffle hash join, so the text side is shuffled once but never sorted.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    materialized = materialize_at(rows, path)
    within_size_limit = folders.size_in_bytes(spark, path) <= MAX_BROADCAST_FILE_BYTES
    if within_size_limit and materialized.count() <= MAX_BROADCAST_ROWS:
        return broadcast(materialized)
    return materialized.hint("shuffle_hash")


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join ``rows`` to a narrow, materialized table with one row and ``size`` per ``key``."""
    return salted_join(
        rows, groups, key, salt_by, find_hot_keys(groups, key), "shuffle_hash"
    )


def find_hot_keys(groups: DataFrame, key: str) -> list:
    """Return the keys to salt by ``size``. Any large group left out has under 1/256 of the rows."""
    largest = (
        groups.filter(col("size") >= MIN_HOT_ROWS).orderBy(desc("size")).select(key)
    )
    return [row[key] for row in largest.take(MAX_HOT_KEYS)]


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: str,
    hot_keys: list,
    join_hint: str,
) -> DataFrame:
    """Inner-join ``rows`` to ``groups``, which has one row per ``key``, using ``join_hint``.

    Rows with a key in ``hot_keys`` are salted with a hash of ``salt_by`` to spread them across the
    shuffle partitions, and the matching ``groups`` row is replicated for each salt value.
    """
    if not hot_keys:
        return rows.join(groups.hint(join_hint), key)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(col(key).isin(hot_keys), n_partitions).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint(join_hint), [key, "_salt"]).drop("_salt")
