"""Save and load a trained `LanguageModel` or `Tagger` as JSON for reuse across jobs."""

from __future__ import annotations

from dataclasses import fields
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from vectormill import storage


def write_model(spark: SparkSession, path: str, model: Any) -> None:
    """Write the model to `path` atomically. An existing file is never overwritten."""
    content = {"names": {}, "arrays": {}}
    for field in fields(model):
        if isinstance(value := getattr(model, field.name), np.ndarray):
            content["arrays"][field.name] = [
                value.dtype.name,
                value.shape,
                value.ravel().tolist(),
            ]
        else:
            content["names"][field.name] = value
    storage.write_json(spark, path, content)


def read_model[Model](spark: SparkSession, path: str, model_cls: type[Model]) -> Model:
    content = storage.read_json(spark, path)
    arrays = {
        name: np.array(values, dtype).reshape(shape)
        for name, (dtype, shape, values) in content["arrays"].items()
    }
    return model_cls(**content["names"], **arrays)
