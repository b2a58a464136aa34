"""Job settings: input and output paths, read options and storage layout."""

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from cardsift.config.loading import ConfigError, read_config, shipped

log = logging.getLogger(__name__)

SECRET_ENV_VAR = "CARDSIFT_MASKING_SECRET"


@dataclass(frozen=True)
class Settings:
    """Settings of a job; `files/settings.toml` explains each. Paths reach Spark unchanged."""

    raw_data_path: str = ""
    optimized_data_path: str = ""
    partition_keys: Sequence[str] = ("category",)
    use_z_score_filter: bool = True
    compression: str = "snappy"
    mixed_headers: bool = False
    strict_types: bool = False
    csv_options: Mapping[str, str] = field(default_factory=dict)
    masking_secret: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if isinstance(self.partition_keys, str):
            raise ConfigError("partition_keys must be a list of column names")
        object.__setattr__(self, "partition_keys", tuple(self.partition_keys))

    def require(self, name: str) -> str:
        """Return the value of a required setting, raising `ConfigError` if it is empty."""
        value = getattr(self, name)
        if not value:
            raise ConfigError(f"this job needs the setting {name}")
        return value


def load_settings(path: str | Path | None = None, **overrides: Any) -> Settings:
    """Load a settings file, defaulting to the bundled one, and apply `overrides`.

    Unknown keys are logged and ignored, since the file may be shared with other tools.
    """
    path = path or shipped("settings")
    config = read_config(path)
    known_keys = {setting.name for setting in fields(Settings)}
    if unknown_keys := sorted(set(config) - known_keys):
        log.info("%s: settings not used: %s", path, unknown_keys)
    values = {name: value for name, value in config.items() if name in known_keys}
    values.setdefault("masking_secret", os.environ.get(SECRET_ENV_VAR, ""))
    return Settings(**(values | overrides))
