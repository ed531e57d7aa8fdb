"""End-to-end pipeline from the shop's CSV exports to spending predictions."""

import operator

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs.dashboard import ReportReader
from spendcast.jobs.exploration import write_eda_report
from spendcast.jobs.features import FEATURE_TABLE_NAME, build_feature_table
from spendcast.jobs.publishing import publish_exports
from spendcast.jobs.training import fit_and_report, with_predictions
from spendcast.ml.samples import with_test_flag
from spendcast.schemas import LABEL, TARGET
from spendcast.session import run_concurrently
from spendcast.sources.tables import write_table
from spendcast.sources.topics import Topic
from spendcast.streaming.medallion import Lake, run_medallion
from spendcast.streaming.state import UNBOUNDED_LATENESS


def run_everything(
    spark: SparkSession, exports: str, root: str, fmt: str = "csv"
) -> DataFrame:
    """Publish, stream, run EDA, build features, train and predict, writing under ``root``.

    A rerun after an interruption or new exports resumes from the checkpoints without duplicating
    events. Invoices can appear in the exports months late, so late events are never dropped.
    """
    topic = Topic(f"{root}/topic")
    lakehouse = Lake(spark, root)
    reports = ReportReader(spark, f"{root}/training", f"{root}/eda_report")

    publish_exports(spark, exports, topic, lakehouse.checkpoint("exports"), fmt)
    run_medallion(topic, lakehouse, UNBOUNDED_LATENESS)

    def train_and_predict() -> DataFrame:
        features_df = build_feature_table(
            spark, lakehouse.silver.path, f"{root}/{FEATURE_TABLE_NAME}"
        )
        training_result = fit_and_report(
            features_df.withColumnRenamed(TARGET, LABEL), reports
        )
        scored_df = with_predictions(
            with_test_flag(features_df), training_result.models
        )
        return write_table(scored_df, f"{root}/predictions")

    def run_eda() -> DataFrame:
        return write_eda_report(spark, lakehouse.silver.path, reports.eda_path)

    return run_concurrently(spark, operator.call, [train_and_predict, run_eda])[0]
