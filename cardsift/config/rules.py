"""Validation rules, fraud detection rules and the mapping of hours to day periods."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from cardsift.config.loading import ConfigError, read_config, shipped
from cardsift.config.schema import FIELD_TYPES

# Output labels of the four six-hour periods: early morning, morning, afternoon and night.
DEFAULT_DAY_PERIODS = {
    "Madrugada": range(0, 6),
    "Manhã": range(6, 12),
    "Tarde": range(12, 18),
    "Noite": range(18, 24),
}

# Valid sections of a rules file and their allowed keys. None means the keys are not checked.
_ALLOWED_KEYS_BY_SECTION = {
    "missing_values": {"critical", "non_critical"},
    "type_validation": {"integer", *FIELD_TYPES},
    "outlier_detection": None,
    "fraud_detection": {
        "high_value_threshold",
        "fast_transaction_time",
        "multi_state_check",
    },
    "duplicates": {"check"},
    "transaction_period_mapping": None,
    "transaction_period_default": None,
}


@dataclass(frozen=True)
class PeriodMap:
    """Maps day periods to their hours. Unmapped hours and null times fall back to `default`."""

    hours: Mapping[str, Sequence[int]] = field(default_factory=DEFAULT_DAY_PERIODS.copy)
    default: str = "Noite"

    def __post_init__(self) -> None:
        hour_counts = Counter(hour for hours in self.hours.values() for hour in hours)
        for hour, count in hour_counts.items():
            if hour not in range(24):
                raise ConfigError(
                    f"the period map lists {hour!r}, which is no hour from 0 to 23"
                )
            if count > 1:
                raise ConfigError(f"the period map lists hour {hour} more than once")


@dataclass(frozen=True)
class Rules:
    """Validation and fraud detection rules for a job. Omitted rules are disabled."""

    critical: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    checked_types: Mapping[str, str] = field(default_factory=dict)
    outlier_thresholds: Mapping[str, float] = field(default_factory=dict)
    high_value_threshold: float | None = None
    fast_seconds: float | None = None
    multi_state_check: bool = False
    duplicate_check: bool = False
    periods: PeriodMap = field(default_factory=PeriodMap)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "Rules":
        """Build rules from the parsed content of a rules file."""
        if "validation" not in config:
            raise ConfigError("rules belong under a top-level 'validation' section")
        sections = {
            name: section
            for name, section in (config["validation"] or {}).items()
            if section
        }
        _reject_unknown_keys(sections)
        missing_value_rules = sections.get("missing_values", {})
        fraud_rules = sections.get("fraud_detection", {})
        return cls(
            critical=tuple(missing_value_rules.get("critical") or ()),
            defaults=dict(missing_value_rules.get("non_critical") or {}),
            checked_types={
                column: "int" if type_name == "integer" else type_name
                for type_name, columns in sections.get("type_validation", {}).items()
                for column in columns
            },
            outlier_thresholds={
                column: _parse_z_threshold(column, rule)
                for column, rule in sections.get("outlier_detection", {}).items()
            },
            high_value_threshold=fraud_rules.get("high_value_threshold"),
            fast_seconds=fraud_rules.get("fast_transaction_time"),
            multi_state_check=bool(fraud_rules.get("multi_state_check")),
            duplicate_check=bool(sections.get("duplicates", {}).get("check")),
            periods=PeriodMap(
                sections.get("transaction_period_mapping", DEFAULT_DAY_PERIODS),
                sections.get("transaction_period_default", PeriodMap.default),
            ),
        )


def load_rules(path: str | Path | None = None) -> Rules:
    """Load a rules file, defaulting to the bundled rules."""
    return Rules.from_mapping(read_config(path or shipped("rules")))


def _reject_unknown_keys(sections: Mapping[str, Any]) -> None:
    """Raise on unknown sections or keys, so that a typo cannot silently disable a rule."""
    for name, section in sections.items():
        if name not in _ALLOWED_KEYS_BY_SECTION:
            raise ConfigError(f"unknown rule section {name!r}")
        if _ALLOWED_KEYS_BY_SECTION[name] and (
            unknown_keys := sorted(set(section) - _ALLOWED_KEYS_BY_SECTION[name])
        ):
            raise ConfigError(f"unknown entries under {name}: {unknown_keys}")


def _parse_z_threshold(column: str, rule: Mapping[str, Any]) -> float:
    method = rule.get("method")
    threshold = rule.get("threshold")
    if method != "zscore":
        raise ConfigError(
            f"unknown outlier method {method!r} for {column}; use 'zscore'"
        )
    if not isinstance(threshold, int | float) or threshold <= 0:
        raise ConfigError(
            f"the outlier threshold of {column} must be a positive number"
        )
    return float(threshold)
