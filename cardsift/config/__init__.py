"""Job configuration: settings, rules and schema."""

from cardsift.config.loading import ConfigError, shipped
from cardsift.config.rules import PeriodMap, Rules, load_rules
from cardsift.config.schema import Field, Schema, load_schema
from cardsift.config.settings import Settings, load_settings

__all__ = [
    "ConfigError",
    "Field",
    "PeriodMap",
    "Rules",
    "Schema",
    "Settings",
    "load_rules",
    "load_schema",
    "load_settings",
    "shipped",
]
