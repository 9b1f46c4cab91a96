"""A deployment's topic, tables, checkpoints and outlier test, from a TOML file; see ``kilnwatch.example.toml``."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from kilnwatch.jobs.global_anomalies import SEASONAL_HYBRID_ESD
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.topic import ParquetTopic, KafkaTopic, Topic
from kilnwatch.sources.workspace import CHECKPOINT_DIR
from kilnwatch.streaming.runner import LIVE_SLICE_MINUTES, StreamRunner


class SettingsError(ValueError):
    """Raised when a setting required by the selected job is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Parsed settings. ``${NAME}`` in a value expands to an environment variable, keeping secrets out of the file."""

    spark: SparkSession
    sections: Mapping[str, Mapping[str, Any]]

    @staticmethod
    def load(spark: SparkSession, path: str | Path) -> Settings:
        return Settings(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def topic(self) -> Topic:
        options = self._options("topic", "options")
        if "path" in self.sections.get("topic", {}):
            return ParquetTopic(self._text("topic", "path"), options)
        return KafkaTopic(
            self._text("topic", "servers"), self._text("topic", "name"), options
        )

    def store(self) -> TableStore:
        destination = self._text("tables", "destination")
        slice_minutes = self.sections["tables"].get("slice_minutes", LIVE_SLICE_MINUTES)
        return TableStore(
            self.spark,
            destination,
            self._options("tables", "jdbc_options"),
            slice_minutes,
        )

    def runner(self, follow: bool) -> StreamRunner:
        """Build a stream runner. The checkpoint location defaults to a fixed path under ``spark.checkpoint.dir``."""
        base_dir = self.spark.conf.get(CHECKPOINT_DIR, None)
        checkpoint_dir = self._text(
            "streams", "checkpoints", base_dir and f"{base_dir}/kilnwatch-streams"
        )
        return StreamRunner(self.store(), checkpoint_dir, follow)

    def outlier_test(self) -> EsdConfig:
        """Return the Seasonal Hybrid ESD config with any overrides from the ``[outlier_test]`` section."""
        overrides = dict(self.sections.get("outlier_test", {}))
        season = replace(
            SEASONAL_HYBRID_ESD.season, points=overrides.pop("season_points", None)
        )
        try:
            return replace(SEASONAL_HYBRID_ESD, season=season, **overrides)
        except (TypeError, ValueError) as error:
            raise SettingsError(
                f"The section [outlier_test] is wrong: {error}"
            ) from None

    def _text(self, section: str, key: str, default: str | None = None) -> str:
        value = self.sections.get(section, {}).get(key, default)
        if value is None:
            raise SettingsError(f"The settings need {key} in the section [{section}].")
        return _expand_env_vars(value)

    def _options(self, section: str, key: str) -> dict[str, str]:
        return {
            option: _expand_env_vars(value)
            for option, value in self.sections.get(section, {}).get(key, {}).items()
        }


def _expand_env_vars(value: object) -> str:
    try:
        return Template(str(value)).substitute(os.environ)
    except KeyError as missing_var:
        raise SettingsError(
            f"The settings use the environment variable {missing_var}, which is not set."
        ) from None
