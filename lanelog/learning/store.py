"""Save and load trained models together with their evaluation metrics."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lanelog.sources.folders import Folder

Metrics = Mapping[str, float | None]

_log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, model: PipelineModel, metrics: Metrics, path: str
) -> None:
    """Write a model and its metrics to a new folder at `path`."""
    folder = Folder(spark, path)
    model.save(folder / "model")
    folder.publish_text("scores.json", json.dumps(metrics))
    _log.info("saved a model to %s with scores %s", folder.path, metrics)


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, Metrics]:
    """Load the model and metrics written by `save_model`."""
    folder = Folder(spark, path)
    return PipelineModel.load(folder / "model"), json.loads(
        folder.read_text("scores.json")
    )
