"""Model persistence: the fitted model is stored under ``model``, its metrics under ``quality``."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from skilltide.sources.files import Location

log = logging.getLogger(__name__)

Model = TypeVar("Model")


def load_or_train(
    spark: SparkSession,
    model_dir: str,
    model_cls: type[Model],
    train: Callable[[], Model | None],
) -> Model | None:
    """Load the model from ``model_dir``, or train and save one if none exists.

    The model is written to a staging path and then moved, so an interrupted run never leaves a
    partial model to be loaded.
    """
    model_path = Location(spark, f"{model_dir}/model")
    if model_path.exists():
        return model_cls.load(model_path.uri)
    if model := train():
        staging_path = Location(spark, f"{model_dir}/_draft-{uuid.uuid4().hex}")
        model.save(staging_path.uri)
        staging_path.move_to(model_path)
    return model


def report_metrics(model_dir: str, metrics: DataFrame) -> None:
    """Log one row of held-out metrics and write it as a new JSON file in ``<model_dir>/quality``."""
    [row] = metrics.collect()
    record = json.dumps(row.asDict())
    log.info("held-out quality of %s: %s", model_dir, record)
    Location(
        metrics.sparkSession, f"{model_dir}/quality/{uuid.uuid4().hex}.json"
    ).write_text(record)
