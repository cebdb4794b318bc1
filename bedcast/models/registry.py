"""Saved models: the deployed pipeline, its recipe, leaderboard and stack weights.

Models are stored under the lake's ``models`` folder, keyed by the identity
(path, size, modification time) of the tables they were trained on, so a
scoring job finds the models trained on the same inputs and a changed input
trains afresh.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bedcast.session import side_by_side, table_path
from bedcast.sources import files


@dataclasses.dataclass
class TrainedModel:
    kind: str
    model: PipelineModel
    recipe: PipelineModel
    leaderboard: DataFrame
    stack: DataFrame
    info: dict


def data_identity(paths: list[str]) -> str:
    """Short hash of the paths, sizes and modification times of all files of the input tables."""
    states = [state for path in paths for state in files.file_states(path)]
    return hashlib.sha1(json.dumps([paths, states]).encode()).hexdigest()[:16]


def model_dir(spark: SparkSession, identity: str, kind: str) -> str:
    return os.path.join(table_path(spark, "models"), identity, kind)


STACK_SCHEMA = T.StructType([T.StructField("target", T.StringType()),
                             T.StructField("model_id", T.StringType()),
                             T.StructField("weight", T.DoubleType())])


def save(spark: SparkSession, folder: str, trained: TrainedModel) -> None:
    """Persist every part of a trained model under ``folder``."""
    side_by_side(spark, [
        lambda: trained.model.write().overwrite().save(os.path.join(folder, "model")),
        lambda: trained.recipe.write().overwrite().save(os.path.join(folder, "recipe")),
        lambda: trained.leaderboard.write.mode("overwrite").parquet(os.path.join(folder, "leaderboard")),
        lambda: trained.stack.write.mode("overwrite").parquet(os.path.join(folder, "stack"))])
    spark.createDataFrame([(json.dumps(trained.info),)], "info string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(folder, "info"))


def exists(folder: str) -> bool:
    """Whether a complete model was saved under ``folder``; its info is written last."""
    return files.exists(os.path.join(folder, "info", "_SUCCESS"))


def load(spark: SparkSession, folder: str, kind: str) -> TrainedModel:
    """Reload a trained model saved by :func:`save`."""
    info = json.loads(spark.read.text(os.path.join(folder, "info")).first()[0])
    model, recipe = side_by_side(spark, [
        lambda part=part: PipelineModel.read().session(spark).load(os.path.join(folder, part)) for part in ("model", "recipe")])
    return TrainedModel(
        kind=kind,
        model=model,
        recipe=recipe,
        leaderboard=spark.read.parquet(os.path.join(folder, "leaderboard")),
        stack=spark.read.parquet(os.path.join(folder, "stack")),
        info=info)
