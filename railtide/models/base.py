"""The base forecaster interface and model persistence."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.functions.numbers import clip_lower
from railtide.sources.filesystem import read_text, require_path, write_text

_METADATA_FILE = "forecaster.json"


class NotEnoughData(ValueError):
    """Raised when the training data is insufficient to fit the forecaster."""


class Forecaster(ABC):
    """Base class for fitted ridership models."""

    name: ClassVar[str]

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that the model can forecast, with a non-negative ``predicted`` column."""

    @abstractmethod
    def _store(self, folder: str) -> dict:
        """Write the model's large artifacts under ``folder`` and return its remaining settings."""

    @classmethod
    @abstractmethod
    def _restore(cls, spark: SparkSession, folder: str, settings: dict) -> Forecaster:
        """Rebuild a model from the artifacts and settings produced by ``_store``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, replacing any existing model."""
        metadata = {"forecaster": self.name, "settings": self._store(folder)}
        write_text(spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Forecaster:
        """Load a saved model of any forecaster type."""
        metadata = json.loads(
            read_text(
                spark, require_path(spark, f"{folder}/{_METADATA_FILE}", "saved model")
            )
        )
        classes_by_name = {
            subclass.name: subclass for subclass in Forecaster.__subclasses__()
        }
        return classes_by_name[metadata["forecaster"]]._restore(
            spark, folder, metadata["settings"]
        )


def new_part_name(prefix: str) -> str:
    """Generate a unique artifact name, so that an existing model stays intact until the metadata file is replaced."""
    return f"{prefix}-{uuid.uuid4().hex}"


def clip_forecast(value: Column | str) -> Column:
    """Clip a model's raw output at zero, since passenger counts cannot be negative."""
    return clip_lower(col(value) if isinstance(value, str) else value, 0.0)
