"""Tests for the end-to-end pipeline, from CSV exports to predictions, and for the CLI."""

from datetime import timedelta

import numpy as np
import pytest

from spendcast import cli
from spendcast.jobs.end_to_end import run_everything
from spendcast.plans import features_sql, ingestion_sql
from spendcast.schemas import MESSAGE_SCHEMA, TARGET
from spendcast.sources.incremental import UpsertTable
from spendcast.sources.reports import read_run_log
from spendcast.sources.shop import get_shop_table_path
from spendcast.sources.tables import read_table
from spendcast.streaming.medallion import Lake
from tests.building import append_parquet_file, make_payload
from tests.comparing import (
    assert_same_rows,
    index_by_user,
    predict_least_squares,
    rmse,
    rows_of,
    run_duckdb_query,
)


@pytest.mark.slow
def test_pipeline_resumes_after_failure(spark, sample_shop, tmp_path, monkeypatch):
    def run_pipeline():
        exports_path = get_shop_table_path(sample_shop, "export_lines")
        return run_everything(spark, exports_path, str(tmp_path), "lines")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(UpsertTable, "write", None)
        run_pipeline()
    predictions = run_pipeline().toArrow()

    expected_features = run_duckdb_query(features_sql.EXPORT_FEATURE_TABLE, sample_shop)
    assert_same_rows(
        predictions.select(expected_features.column_names), expected_features
    )
    customers = index_by_user(predictions)
    train = customers[~customers.is_test]
    expected = predict_least_squares(train, customers, label=TARGET)
    for column in ("linear_regression", "glr_regressor"):
        np.testing.assert_allclose(customers[column], expected, atol=1e-6)
    for column in ("decision_tree", "random_forest", "gbt_regressor"):
        assert rmse(train[TARGET], train[column]) <= train[TARGET].std(ddof=0)

    lakehouse = Lake(spark, str(tmp_path))
    source_events = run_duckdb_query(
        ingestion_sql.EXPORTED_EVENTS, sample_shop
    ).to_pandas()
    report = dict(rows_of(read_table(spark, f"{tmp_path}/eda_report"), "label", "n"))
    gold_event_count = sum(
        count for (count,) in rows_of(lakehouse.gold.read(), "event_count")
    )
    assert lakehouse.bronze.read().count() == len(source_events)
    assert (
        lakehouse.silver.read().count()
        == gold_event_count
        == report["rows"]
        == len(source_events.drop_duplicates())
    )
    assert read_run_log(spark, f"{tmp_path}/training/runs").count() == 15


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_runs_job_and_prints_result(command, tmp_path, capsys):
    append_parquet_file(
        tmp_path / "topic",
        [{"payload": make_payload("10:00", "customer-17")}],
        MESSAGE_SCHEMA,
    )
    options = (
        "--topic-format parquet --topic-option maxFilesPerTrigger=1 --lateness any"
    )
    paths = [tmp_path / name for name in ("topic", "silver", "checkpoint")]
    command("clean-silver", *paths, *options.split(), "--state-partitions", 1)
    assert "customer-17" in capsys.readouterr().out


def test_cli_lists_and_runs_predefined_queries(command, sample_shop, tmp_path, capsys):
    command("list-queries")
    assert "Count and share of each event type." in capsys.readouterr().out
    command("run-query", "event_type_distribution", sample_shop, "--output", tmp_path)
    assert "purchase" in capsys.readouterr().out
    assert (tmp_path / "version=1").is_dir()


def test_cli_reports_missing_input_in_one_line(command, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        command("write-eda-report", tmp_path / "events", tmp_path / "report")
    assert (
        capsys.readouterr().err
        == f"spendcast: error: There is no table at {tmp_path}/events\n"
    )


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parses_durations():
    assert [cli.duration("90s"), cli.duration("2d")] == [
        timedelta(seconds=90),
        timedelta(days=2),
    ]
