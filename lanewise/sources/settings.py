"""Load training settings from JSON or YAML, and validate that resumed runs match their saved settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.sources import files

try:
    import yaml
except ImportError:
    yaml = None

_SETTINGS_FILE = "_settings.json"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and the output location (``<output_dir>/<version>``) of the corpus and model.

    ``augmentation`` sets fields of ``lanewise.operators.batches.Augmentation`` for the job that
    trains on augmented series. ``boosting`` sets fields of ``BoostingParams``.
    """

    output_dir: str | None = None
    version: str = "v1"
    seed: int = DEFAULT_SEED
    epochs: int = 2
    loss: str = "mse"
    scaler: str = "min_max"
    validation_share: float = 0.1
    augmentation: dict[str, float] | None = None
    boosting: dict[str, float] | None = None

    def __post_init__(self) -> None:
        if self.epochs < 1 or not 0 <= self.validation_share < 1:
            raise ValueError(f"Nothing would be trained with {self}")

    def shaping_the_model(self) -> dict[str, Any]:
        """Return the settings that epoch checkpoints depend on."""
        excluded_fields = ("output_dir", "version", "epochs", "boosting")
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in excluded_fields
        }


def load_settings(
    spark: SparkSession,
    path: str | None,
    defaults: TrainingSettings = TrainingSettings(),
) -> TrainingSettings:
    """Load a settings file, using ``defaults`` for missing keys. Raise ``ValueError`` on unknown keys."""
    if path is None:
        return defaults
    content = files.read_bytes(spark, path)
    if not path.endswith((".yaml", ".yml")):
        overrides = json.loads(content)
    elif yaml is None:
        raise RuntimeError(f"Reading {path} needs PyYAML; a JSON file does not")
    else:
        overrides = yaml.safe_load(content) or {}
    unknown_keys = sorted(
        set(overrides) - {field.name for field in fields(TrainingSettings)}
    )
    if unknown_keys:
        raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
    return replace(defaults, **overrides)


def has_settings(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_SETTINGS_FILE}")


def save_or_validate_settings(
    spark: SparkSession, folder: str, settings: Mapping[str, Any]
) -> None:
    """Save ``settings`` in ``folder`` on the first run. On later runs, raise ``ValueError`` if they have changed."""
    path = f"{folder}/{_SETTINGS_FILE}"
    current = json.loads(json.dumps(settings))
    if not files.exists(spark, path):
        files.write_bytes(spark, path, json.dumps(current, indent=1).encode())
        return
    saved = json.loads(files.read_bytes(spark, path))
    if changed := sorted(
        name
        for name in saved.keys() | current.keys()
        if saved.get(name) != current.get(name)
    ):
        raise ValueError(
            f"{folder} was made under other settings ({', '.join(changed)}), so it cannot be resumed"
        )
