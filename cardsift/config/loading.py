"""Read TOML, JSON or YAML configuration files from a local path or a storage URI."""

import json
import re
import tomllib
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException

from cardsift.session import get_or_create_session

try:
    import yaml
except ImportError:
    yaml = None

_URI_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]+:/")


class ConfigError(ValueError):
    """Raised when the configuration is invalid or unsupported."""


def shipped(name: str) -> Path:
    """Return the path of a configuration file bundled with the package, such as `rules`."""
    return Path(__file__).parent / "files" / f"{name}.toml"


def read_config(path: str | Path) -> dict[str, Any]:
    """Parse a configuration file, inferring the format from its extension."""
    suffix = Path(path).suffix
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    if suffix not in parsers:
        raise ConfigError(f"{path}: the name must end in one of {', '.join(parsers)}")
    config = parsers[suffix](_text(str(path)))
    if not isinstance(config, dict):
        raise ConfigError(f"{path}: expected names with values at the top level")
    return config


def _text(path: str) -> str:
    if not _URI_PATTERN.match(path):
        return Path(path).read_text(encoding="utf-8")
    try:
        return "".join(
            text
            for (text,) in get_or_create_session()
            .read.text(path, wholetext=True)
            .take(1)
        )
    except AnalysisException as error:
        raise FileNotFoundError(f"no file at {path}") from error


def _parse_yaml(text: str) -> Any:
    if yaml is None:
        raise ConfigError("YAML files need PyYAML; install it, or use TOML or JSON")
    return yaml.safe_load(text)
