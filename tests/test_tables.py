"""Tests for table storage: atomic writes, idempotent writes, time travel and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from spendcast.session import WRITE_DEFAULTS, run_concurrently
from spendcast.sources.incremental import AppendTable, UpsertTable
from spendcast.sources.scratch import (
    checkpointed,
    materialize,
    new_scratch_path,
    workspace,
)
from spendcast.sources.tables import (
    read_validated_table,
    create_small_df,
    read_table,
    list_table_versions,
    write_table,
)
from tests.comparing import rows_of

KEY_VALUE_SCHEMA = "key string, value int"


def make_key_value_df(spark, **values):
    return create_small_df(spark, list(values.items()), KEY_VALUE_SCHEMA)


def make_failing_df(spark):
    value_col = when(col("id") < 3, 0).otherwise(raise_error("made to fail"))
    return spark.range(4, numPartitions=4).select(
        lit("z").alias("key"), value_col.alias("value")
    )


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, f"{tmp_path}/nowhere")


def test_read_validated_table_rejects_missing_columns(spark, tmp_path):
    assert rows_of(read_validated_table(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == []
    write_table(make_key_value_df(spark, a=1).drop("value"), str(tmp_path))
    with pytest.raises(ValueError, match="lacks value"):
        read_validated_table(spark, str(tmp_path), KEY_VALUE_SCHEMA)


def test_rejects_write_to_path_of_different_table_type(spark, tmp_path):
    append_path = f"{tmp_path}/a, b"
    overwrite_path = f"{tmp_path}/replaced"
    df = make_key_value_df(spark, a=1).withColumn("batch_id", lit(0))
    AppendTable(spark, append_path, KEY_VALUE_SCHEMA).write_each(df)
    write_table(df, overwrite_path)
    for write in (
        lambda: write_table(df, append_path),
        lambda: AppendTable(spark, overwrite_path, KEY_VALUE_SCHEMA).write_each(df),
        lambda: UpsertTable(
            spark, overwrite_path, KEY_VALUE_SCHEMA, ("key",)
        ).write_each(df),
    ):
        with pytest.raises(ValueError, match="holds other data"):
            write()


def test_overwrite_keeps_previous_version_readable(spark, tmp_path):
    path = str(tmp_path)
    first_version_df = write_table(make_key_value_df(spark, a=1), path, ["key"])
    write_table(make_key_value_df(spark, b=2), path, ["key"])
    assert rows_of(read_table(spark, path), "key", "value") == [("b", 2)]
    assert rows_of(first_version_df) == rows_of(
        read_table(spark, path, version=1), "key", "value"
    )
    assert rows_of(first_version_df) == [("a", 1)]


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path)
    write_table(make_key_value_df(spark, a=1), path)
    with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
        write_table(make_failing_df(spark), path)
    assert rows_of(read_table(spark, path)) == [("a", 1)]
    assert rows_of(write_table(make_key_value_df(spark, b=2), path)) == [("b", 2)]


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_write_table_supports_other_file_formats(spark, tmp_path, fmt):
    assert rows_of(
        write_table(make_key_value_df(spark, a=1), str(tmp_path), fmt=fmt)
    ) == [("a", 1)]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    assert rows_of(table.read()) == []
    table.write(make_key_value_df(spark, a=1), 0)
    snapshot_df = table.read()
    table.write(make_key_value_df(spark, again=1), 0)
    with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
        table.write(make_failing_df(spark), 1)
    table.write(make_key_value_df(spark, b=2), 1)
    assert rows_of(spark.read.parquet(table.path)) == [("a", 1, 0), ("b", 2, 1)]
    assert rows_of(snapshot_df) == rows_of(table.read_as_of(0)) == [("a", 1, 0)]


def test_conflicting_commit_of_same_batch_fails(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "key string", batch_column="value")
    [first], [second] = table.stage(make_key_value_df(spark, a=-1)), table.stage(
        make_key_value_df(spark, b=-1)
    )
    table.commit(first)
    with pytest.raises(Py4JJavaError, match="already exists"):
        table.commit(second)
    assert rows_of(table.read()) == [("a", -1)]


def test_append_table_supports_schema_evolution(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write(make_key_value_df(spark, a=1).drop("value"), 0)
    table.write(make_key_value_df(spark, b=2).withColumn("note", lit("new")), 1)
    merged_rows = rows_of(table.read_evolving(), "key", "value", "note")
    assert merged_rows == [("a", None, None), ("b", 2, "new")]


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=("key",), max_batches=2
    )
    batches = {
        1: {"a": 1, "b": 1},
        2: {"b": None},
        4: {},
        5: {"a": 0, "c": 3},
        10: {"b": 9},
    }
    expected = {}
    for batch_id, values in batches.items():
        table.write(make_key_value_df(spark, **values), batch_id)
        table.write(make_key_value_df(spark, repeated=0), 1)
        expected |= values
        assert rows_of(table.read()) == sorted(expected.items())
    assert list_table_versions(spark, table.path) == [1, 2, 3]
    with pytest.raises(ValueError, match="can't follow"):
        table.write(make_key_value_df(spark, a=7), 3)


def test_additive_columns_are_summed_across_batches_and_compactions(spark, tmp_path):
    schema = "key string, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ("key",), max_batches=2, additive=("value",)
    )
    for batch_id in (1, 2, 2, 3, 4):
        table.write(create_small_df(spark, [("a", batch_id)], schema), batch_id)
    assert rows_of(table.read()) == [("a", 10)]


def test_write_defaults_stay_set_until_all_concurrent_writers_finish(spark, tmp_path):
    session, [(conf_key, conf_value)] = spark.newSession(), WRITE_DEFAULTS.items()
    session.conf.unset(conf_key)

    def write_and_get_conf(table_name):
        write_table(make_key_value_df(session, a=1), f"{tmp_path}/{table_name}")
        return session.conf.get(conf_key)

    assert run_concurrently(session, write_and_get_conf, "ab") == [conf_value] * 2
    assert session.conf.get(conf_key, None) is None


def test_workspaces_and_checkpoints_are_cleaned_up_on_exit(spark):
    def list_part_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    files_before = list_part_files()
    with workspace(spark, "trial") as scratch, checkpointed(
        make_key_value_df(spark, a=1)
    ) as checkpointed_df:
        assert rows_of(scratch.store(checkpointed_df, "copy")) == [("a", 1)]
        assert len(list_part_files() - files_before) == 2
    assert list_part_files() == files_before


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(make_key_value_df(spark, a=1), "trial")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "trial"
        )
