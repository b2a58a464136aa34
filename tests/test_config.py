import json

import pytest

from cardsift.config import (
    ConfigError,
    PeriodMap,
    Rules,
    Settings,
    load_rules,
    load_schema,
    load_settings,
    shipped,
)
from cardsift.config.settings import SECRET_ENV_VAR
from cardsift.layout import EXPORT_FIELDS, EVENT_TIME_COL, TIME_PART_COLUMNS


def make_rules(**sections):
    return Rules.from_mapping({"validation": sections})


def test_default_rules():
    rules = load_rules()
    assert rules.critical == ("cc_num", "amt", "is_fraud")
    assert rules.defaults["merchant"] == "Desconhecido"
    assert rules.outlier_thresholds == {"amt": 3}
    assert (rules.high_value_threshold, rules.fast_seconds) == (10_000, 10)
    assert rules.multi_state_check and rules.duplicate_check


def test_default_schema_declares_export_fields():
    assert set(load_schema().names) == set(EXPORT_FIELDS) - set(TIME_PART_COLUMNS) | {
        EVENT_TIME_COL
    }


def test_bundled_settings_match_defaults():
    assert (
        load_settings(raw_data_path="", optimized_data_path="", masking_secret="")
        == Settings()
    )


def test_omitted_or_null_section_adds_no_rules():
    assert make_rules() == make_rules(duplicates=None) == Rules()


@pytest.mark.parametrize(
    "sections, message",
    [
        ({"outlier_detection": {"amt": {"method": "iqr", "threshold": 3}}}, "iqr"),
        (
            {"outlier_detection": {"amt": {"method": "zscore", "threshold": 0}}},
            "positive",
        ),
        ({"missing_value": {"critical": ["amt"]}}, "missing_value"),
        ({"missing_values": {"critcal": ["amt"]}}, "critcal"),
        ({"fraud_detection": {"high_value": 5}}, "high_value"),
        ({"type_validation": {"number": ["amt"]}}, "number"),
        (
            {"transaction_period_mapping": {"early": [1, 2], "late": [2, 3]}},
            "hour 2 more than once",
        ),
        ({"transaction_period_mapping": {"early": [1, 1]}}, "hour 1 more than once"),
        ({"transaction_period_mapping": {"late": [24]}}, "24"),
    ],
)
def test_invalid_rules_raise_descriptive_errors(sections, message):
    with pytest.raises(ConfigError, match=message):
        make_rules(**sections)


def test_custom_period_map_loads_its_default_period():
    periods = load_rules(shipped("rules_shifts")).periods
    assert periods.default == "other" and periods != PeriodMap()


def test_yaml_and_json_load_identical_rules(tmp_path):
    yaml = pytest.importorskip("yaml")
    content = {
        "validation": {
            "missing_values": {"critical": ["amt"], "non_critical": {"city": "Não"}}
        }
    }
    (tmp_path / "rules.yaml").write_text(
        yaml.safe_dump(content, allow_unicode=True), encoding="utf-8"
    )
    (tmp_path / "rules.json").write_text(json.dumps(content))
    expected = Rules(critical=("amt",), defaults={"city": "Não"})
    assert (
        load_rules(tmp_path / "rules.yaml")
        == load_rules(tmp_path / "rules.json")
        == expected
    )


@pytest.mark.parametrize(
    "fields",
    [
        [{"name": "a", "type": "money"}],
        [{"name": "a"}, {"name": "a"}],
        [{"type": "int"}],
    ],
)
def test_invalid_schema_raises_config_error(tmp_path, fields):
    (tmp_path / "schema.json").write_text(json.dumps({"fields": fields}))
    with pytest.raises(ConfigError):
        load_schema(tmp_path / "schema.json")


def test_load_settings_ignores_unknown_keys_and_preserves_uris(tmp_path):
    (tmp_path / "settings.toml").write_text(
        'environment = "local"\noptimized_data_path = "s3a://b/out/"'
    )
    assert (
        load_settings(tmp_path / "settings.toml").optimized_data_path == "s3a://b/out/"
    )


def test_masking_secret_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    # Dummy secret used only in this test.
    monkeypatch.setenv(SECRET_ENV_VAR, "swordfish")
    settings = load_settings()
    assert settings.require(
        "masking_secret"
    ) == "swordfish" and "swordfish" not in repr(settings)
    monkeypatch.delenv(SECRET_ENV_VAR)
    with pytest.raises(ConfigError, match="masking_secret"):
        load_settings().require("masking_secret")
