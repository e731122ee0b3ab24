"""Persist fitted models to directories so they can be reused without refitting."""

import json
from collections.abc import Callable
from typing import Any, Protocol, Self, TypeVar

from pyspark.sql import SparkSession

from tidewick.sources.files import count_glob_matches, create_text_atomically, read_text

# Written last and atomically, so its presence marks the model directory as complete.
STATE_FILE = "model.json"


class Storable(Protocol):
    """A model that can be saved to and loaded from a directory."""

    def save(self, spark: SparkSession, model_dir: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self: ...


Model = TypeVar("Model", bound=Storable)


def model_exists(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a complete model."""
    return count_glob_matches(spark, model_dir, STATE_FILE) > 0


def save_state(spark: SparkSession, model_dir: str, state: dict[str, Any]) -> None:
    """Write the model's feature list, training statistics and parameters, marking its directory as complete."""
    create_text_atomically(
        spark, f"{model_dir}/{STATE_FILE}", json.dumps(state, indent=1)
    )


def load_state(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read the model state written by ``save_state``."""
    return json.loads(read_text(spark, f"{model_dir}/{STATE_FILE}"))


def load_or_fit(
    spark: SparkSession,
    model_dir: str,
    model_cls: type[Model],
    fit_fn: Callable[[], Model],
) -> Model:
    """Load the model from ``model_dir``, or fit and save one if none exists."""
    if model_exists(spark, model_dir):
        return model_cls.load(spark, model_dir)
    model = fit_fn()
    model.save(spark, model_dir)
    return model
