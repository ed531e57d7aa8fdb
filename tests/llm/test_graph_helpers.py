"""Tests for connected components and skew-resistant joins."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, spark_partition_id

from spendcast.llm import joins
from spendcast.llm.components import connected_components
from spendcast.sources.scratch import workspace
from tests.comparing import rows_of
from tests.llm.corpora import find_connected_components, table


def test_components_handle_chains_stars_self_loops_and_duplicate_edges(spark):
    rng, chain = random.Random(1), list(range(150))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(200, 400))]
    edges += [(500, 500), (601, 600), (600, 601), (-5, 601)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark, "test") as scratch:
        components_df = connected_components(
            table(spark, edges, "a long, b long").select("a", "b"), scratch
        )
        assert rows_of(components_df) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def test_hot_key_is_spread_across_partitions_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(6000).withColumn("key", greatest("id", lit(4000)))
    group_sizes_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    joined = joins.join_groups(skewed_df, group_sizes_df, "key", "id")
    partition_sizes = [
        count for _, count in rows_of(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2500


def test_join_side_is_broadcast_only_within_the_row_limit(spark, monkeypatch):
    def get_join_plan():
        joined = spark.range(10**9).join(
            joins.materialize_with_join_hint(spark.range(10), "side"), "id", "left"
        )
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    assert "ShuffledHashJoin" in get_join_plan()
