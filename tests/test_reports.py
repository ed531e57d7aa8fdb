"""Tests for the run log, the model comparison CSV export and the dashboard report readers."""

import math

import pytest

from spendcast.jobs.dashboard import (
    EDA_REPORT_SCHEMA,
    ReportReader,
    export_comparison,
    refresh_dashboard,
)
from spendcast.jobs.training import log_scored_runs
from spendcast.schemas import MODEL_RUN_SCHEMA, SCORE_SCHEMA
from spendcast.sources.tables import create_small_df, write_table
from tests.building import at, append_parquet_file, make_scores
from tests.comparing import rows_of


@pytest.fixture
def tracker(tmp_path):
    """Return the paths of the scores table and the model runs table."""
    return f"{tmp_path}/scores", f"{tmp_path}/runs"


def record_run(tracker_paths, run_id, model_type, error):
    run = {
        "run_id": run_id,
        "model_type": model_type,
        "started_at": at(f"1{run_id}:00"),
    }
    append_parquet_file(
        tracker_paths[0],
        make_scores([(5.0, 5.0 - error), (1.0, math.nan)], run_id),
        SCORE_SCHEMA,
    )
    append_parquet_file(tracker_paths[1], [run], MODEL_RUN_SCHEMA)


def test_run_log_retains_earlier_runs_without_duplicates(spark, tracker, tmp_path):
    for run_id in (1, 2):
        record_run(tracker, run_id, "Decision_Tree", error=run_id)
        log_scored_runs(spark, *tracker, f"{tmp_path}/log")
    log_df = log_scored_runs(spark, *tracker, f"{tmp_path}/log")
    assert rows_of(log_df, "run_id", "metric", "metric_value") == [
        (1, "mae", 1.0),
        (1, "r2", None),
        (1, "rmse", 1.0),
        (2, "mae", 2.0),
        (2, "r2", None),
        (2, "rmse", 2.0),
    ]


def test_export_replaces_previous_version_with_single_csv(spark, tracker, tmp_path):
    for run_id in (1, 2):
        record_run(tracker, run_id, "Decision_Tree", error=run_id)
        exported_df = export_comparison(spark, *tracker, f"{tmp_path}/export")
    [csv_path] = (tmp_path / "export" / "version=2").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "Model,RMSE,MAE,R2,Real_RMSE,Real_MAE",
        "Decision_Tree,2.0,2.0,,71.0,71.0",
    ]
    assert rows_of(exported_df) == [("Decision_Tree", 2.0, 2.0, None, 71.0, 71.0)]


def test_dashboard_shows_latest_run_per_model(spark, tracker, tmp_path):
    record_run(tracker, 1, "Decision_Tree", error=1.0)
    record_run(tracker, 2, "Decision_Tree", error=2.0)
    record_run(tracker, 3, "Random_Forest", error=-3.0)
    reader = refresh_dashboard(spark, *tracker, f"{tmp_path}/reports")
    assert rows_of(reader.model_types()) == [("Decision_Tree",), ("Random_Forest",)]
    assert rows_of(reader.residuals("Decision_Tree"), "residual") == [(2.0,)]
    assert rows_of(reader.residuals("decision_tree")) == []
    assert rows_of(
        reader.residual_charts("Decision_Tree"), "chart", "user_id", "x", "y"
    ) == [
        *[("diagonal", None, 5.0, 5.0)] * 2,
        ("histogram", None, 2.0, 1.0),
        ("scatter", "u0", 5.0, 3.0),
    ]
    for report_df in (reader.model_types(), reader.residual_charts()):
        assert not any(reader.residuals_path in path for path in report_df.inputFiles())


def test_eda_charts_skip_missing_report_sections(spark, tmp_path):
    reader = ReportReader(spark, str(tmp_path))
    rows = [
        ("view", 3, "event_type"),
        ("purchase", 1, "event_type"),
        ("rows", 4, "basic"),
    ]
    write_table(
        create_small_df(spark, rows, EDA_REPORT_SCHEMA), reader.eda_path, ["section"]
    )
    assert rows_of(reader.eda_charts(), "chart", "label", "share") == [
        ("event_type", "purchase", 0.25),
        ("event_type", "view", 0.75),
    ]


def test_dashboard_warns_and_is_empty_before_training(spark, tmp_path, caplog):
    reader = ReportReader(spark, str(tmp_path))
    assert rows_of(reader.comparison_chart()) == rows_of(reader.model_types()) == []
    assert rows_of(reader.residual_charts()) == rows_of(reader.eda_charts()) == []
    for expected_warning in (
        "no model comparison",
        "no charts of any model",
        "no exploratory report",
    ):
        assert expected_warning in caplog.text
