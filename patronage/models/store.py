"""Save and load fitted models.

A model is published as a single-row table together with its scaling statistics, so the two always stay in sync.
"""

from dataclasses import asdict, fields
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from patronage.models.bayes import BayesModel
from patronage.models.linear import LinearModel
from patronage.operators.scaling import Standardizer
from patronage.sources.storage import publish, read_published

Model = TypeVar("Model", LinearModel, BayesModel)


def save_model(
    spark: SparkSession,
    table: str,
    scaler: Standardizer,
    model: LinearModel | BayesModel,
) -> None:
    """Publish a model together with its feature scaler."""
    publish(
        spark.createDataFrame(
            pa.Table.from_pylist([{**asdict(scaler), **asdict(model)}])
        ),
        table,
    )


def load_model(
    spark: SparkSession, table: str, model_cls: type[Model]
) -> tuple[Standardizer, Model]:
    """Load the scaler and model most recently saved to ``table``."""
    row = read_published(spark, table).first()
    scaler, model = (
        cls(*[tuple(row[field.name]) for field in fields(cls)])
        for cls in (Standardizer, model_cls)
    )
    return scaler, model
