"""Row filtering, train/test splitting and deterministic partitioning of training data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendcast.functions.numbers import all_finite, hash_percentile
from spendcast.schemas import FEATURE_COLUMNS, LABEL

SEED = 42
TEST_PCT = 20

_MIN_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 500_000


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


def filter_valid_rows(
    customers: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Keep customers whose features and label are all non-null and finite. Nothing is imputed."""
    return customers.filter(all_finite([*features, LABEL]))


def with_test_flag(
    customers: DataFrame,
    test_pct: int = TEST_PCT,
    seed: int = SEED,
    key: str = "user_id",
) -> DataFrame:
    """Add ``is_test``, assigned deterministically from a hash of the key and the seed."""
    return customers.withColumn("is_test", hash_percentile(key, seed) >= 100 - test_pct)


def train_test_split(
    customers: DataFrame,
    test_pct: int = TEST_PCT,
    seed: int = SEED,
    key: str | None = "user_id",
) -> tuple[DataFrame, DataFrame]:
    """Split customers into training and test sets.

    If ``key`` is None, rows are sampled by position, so the split depends on the partitioning.
    """
    if key is None:
        train_df, test_df = customers.randomSplit(
            [100.0 - test_pct, float(test_pct)], seed
        )
        return train_df, test_df
    flagged = with_test_flag(customers, test_pct, seed, key)
    is_test = col("is_test")
    return flagged.filter(~is_test).drop(is_test), flagged.filter(is_test).drop(is_test)


def repartition_deterministically(customers: DataFrame) -> DataFrame:
    """Repartition and sort customers by ``user_id`` so that training is reproducible.

    Tree models sample by partition and row position, so a seed alone is not enough. Here both
    depend only on the customer ids and row count, not on input partitioning or cluster size, and
    a partition is recomputed identically after executor loss.
    """
    row_count = customers.count()
    # A fit runs hundreds of short stages, so the partition count only doubles for every 4x
    # increase in rows, until partitions reach _MAX_TASK_ROWS.
    doublings = math.floor(math.log(max(row_count / _MIN_TASK_ROWS, 1), 4))
    num_partitions = max(2**doublings, math.ceil(row_count / _MAX_TASK_ROWS))
    return customers.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
