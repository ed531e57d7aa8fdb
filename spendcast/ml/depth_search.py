"""Tune the regression tree's depth on a validation set of customers.

Trees are grown greedily, level by level, so every shallower tree is a truncation of the deepest
one. Only the deepest tree is fitted. A single pass aggregates label moments per leaf, and merging
leaves gives the nodes, predictions and errors of all shallower trees.
"""

import math
from collections import defaultdict

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from spendcast.functions.numbers import hash_percentile
from spendcast.ml.moments import Moments, compute_label_moments
from spendcast.ml.preprocessing import with_scaled_vector
from spendcast.ml.regressors import decision_tree
from spendcast.ml.samples import SEED, TEST_PCT, filter_valid_rows
from spendcast.ml.training import fit_pipeline
from spendcast.sources.tables import create_small_df

VALIDATION_PCT = 20
DEPTH_RESULT_SCHEMA = (
    "max_depth int, train_rows bigint, validation_rows bigint, train_rmse double, "
    "validation_rmse double, is_best boolean, test_rmse double"
)


def with_split_role(customers: DataFrame) -> DataFrame:
    """Add a ``role`` column: train, validation or test. The test set matches the standard split."""
    percentile = hash_percentile("user_id", SEED)
    role = (
        when(percentile >= 100 - TEST_PCT, "test")
        .when(percentile >= 100 - TEST_PCT - VALIDATION_PCT, "validation")
        .otherwise("train")
    )
    return customers.withColumn("role", role)


def search_depths(customers: DataFrame, max_depth: int = 8) -> DataFrame:
    """Return train and validation RMSE per depth, and test RMSE for the best depth only."""
    split_df = with_split_role(filter_valid_rows(customers))
    model = fit_pipeline(
        split_df.filter(col("role") == "train"), decision_tree(max_depth)
    )
    tree = model.stages[-1]
    predictions = tree.transform(
        with_scaled_vector(model, split_df), {tree.leafCol: "leaf"}
    )
    leaf_moments = compute_label_moments(predictions, "role", "leaf")
    paths = _leaf_paths(tree._java_obj.rootNode(), max_depth)

    def count_rows(role: str) -> int:
        return sum(
            moments.rows
            for (leaf_role, _), moments in leaf_moments.items()
            if leaf_role == role
        )

    def merge_leaves(role: str, depth: int) -> dict[int, Moments]:
        node_moments = defaultdict(Moments)
        for leaf, path in enumerate(paths):
            node_moments[path >> (max_depth - depth)] += leaf_moments.get(
                (role, leaf), Moments()
            )
        return node_moments

    def rmse(role: str, depth: int) -> float | None:
        train_moments = merge_leaves("train", depth)
        squared_errors = (
            moments.squared_error(train_moments[node].mean)
            for node, moments in merge_leaves(role, depth).items()
        )
        return (
            math.sqrt(math.fsum(squared_errors) / count_rows(role))
            if count_rows(role)
            else None
        )

    depths = range(1, max_depth + 1)
    best_depth = min(depths, key=lambda depth: rmse("validation", depth) or 0.0)
    results = [
        (
            depth,
            count_rows("train"),
            count_rows("validation"),
            rmse("train", depth),
            rmse("validation", depth),
            depth == best_depth,
            rmse("test", depth) if depth == best_depth else None,
        )
        for depth in depths
    ]
    return create_small_df(customers.sparkSession, results, DEPTH_RESULT_SCHEMA)


def _leaf_paths(node: JavaObject, num_bits: int) -> list[int]:
    """Encode the path from ``node`` to each leaf (left 0, right 1), zero-padded to ``num_bits``.

    Leaves are returned left to right, matching the tree's leaf indices.
    """
    if node.getClass().getSimpleName() == "LeafNode":
        return [0]
    left, right = (
        _leaf_paths(child, num_bits - 1)
        for child in (node.leftChild(), node.rightChild())
    )
    return [*left, *(2 ** (num_bits - 1) + path for path in right)]
