"""Resolve a job's environment from its parameters, falling back to a JSON settings file."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from oreline.errors import JobError
from oreline.sources import files


class SettingsError(JobError):
    """Raised when neither the job parameters nor the settings file define a valid environment."""


@dataclass(frozen=True)
class Environment:
    """The catalog, schema and CSV landing path of an environment."""

    catalog: str
    schema: str
    volume_path: str | None = None


def resolve_environment(
    spark: SparkSession,
    parameters: Mapping[str, str | None],
    settings_file: str | None = None,
    *,
    needs_volume: bool = True,
) -> Environment:
    """Load all settings from ``parameters`` if complete, otherwise from ``settings_file``.

    The sources are never merged, so a partially configured job cannot load one environment's files into another's
    tables. Parameters are complete if none is missing and the catalog is not blank. Only ingestion needs a volume.
    """
    required_keys = (
        ("catalog", "schema", "volume_path") if needs_volume else ("catalog", "schema")
    )
    has_all_parameters = (
        all(parameters.get(key) is not None for key in required_keys)
        and parameters["catalog"].strip()
    )
    settings = (
        parameters if has_all_parameters else _read_settings(spark, settings_file)
    )
    invalid_keys = [
        key for key in required_keys if not isinstance(settings.get(key), str)
    ]
    if invalid_keys:
        raise SettingsError(f"Settings lack a text value for {', '.join(invalid_keys)}")
    return Environment(**{key: settings[key] for key in required_keys})


def _read_settings(spark: SparkSession, path: str | None) -> Mapping[str, object]:
    if path is None or not files.exists(spark, path):
        raise SettingsError(
            f"Job parameters are incomplete and there is no settings file (given: {path})"
        )
    try:
        settings = json.loads(files.read_text(spark, path))
    except ValueError as error:
        raise SettingsError(f"{path} is not JSON: {error}") from error
    if not isinstance(settings, dict):
        raise SettingsError(f"{path} does not hold a JSON object")
    return settings
