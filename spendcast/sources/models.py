"""Model persistence. Each set of models is published atomically as a single version."""

from collections.abc import Iterable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from spendcast.session import run_concurrently
from spendcast.sources import folders
from spendcast.sources.tables import new_version, list_table_versions, get_version_path


def save_models(
    spark: SparkSession, models: Mapping[str, PipelineModel], root: str
) -> int:
    """Save each pipeline, with its feature order and scaling, as ``model_<name>`` in a new version.

    Returns the new version number.
    """
    with new_version(spark, root) as staging_path:
        run_concurrently(
            spark,
            lambda name: models[name].save(f"{staging_path}/model_{name}"),
            models,
        )
    return list_table_versions(spark, root)[-1]


def load_models(
    spark: SparkSession, root: str, names: Iterable[str], version: int | None = None
) -> dict[str, PipelineModel]:
    """Load the named pipelines from a single version, defaulting to the latest."""
    version_path = get_version_path(spark, root, version)
    model_paths = {name: f"{version_path}/model_{name}" for name in names}
    for path in model_paths.values():
        folders.require_exists(spark, path, "saved model")
    return dict(
        zip(
            model_paths,
            run_concurrently(spark, PipelineModel.load, model_paths.values()),
        )
    )
