"""Tests for fraud rule boundary conditions and configuration. All data is synthetic."""

from dataclasses import replace

import pytest

from cardsift.config import Rules
from cardsift.detection import behaviour
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.screening import (
    FAST_TRANSACTIONS_FLAG,
    HIGH_VALUE_FLAG,
    MULTI_STATE_FLAG,
    add_flags,
)
from cardsift.plans.screening import screen
from cardsift.sources.tables import HISTORY
from tests.support import assert_same_rows, at, make_df, get_executed_plan, collect_rows

SCHEMA = "cc_num string, trans_num string, unix_time int, amt double, state string"


def test_rules_at_boundary_values(spark, rules):
    rows = [
        ("1", "first", 100, 10_000.0, "AA"),
        ("1", "after ten", 110, 10_000.01, "Não informado"),
        ("1", "after nine", 119, 1.0, None),
        ("1", "no time", None, 1.0, "AA"),
        ("2", "earliest", -(2**31), 1.0, "AA"),
        ("2", "latest", 2**31 - 1, 1.0, "aa"),
    ]
    flagged_df = add_flags(make_df(spark, SCHEMA, rows), rules).select(
        "trans_num", HIGH_VALUE_FLAG, FAST_TRANSACTIONS_FLAG, MULTI_STATE_FLAG
    )
    expected = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 1), (0, 0, 1)]
    assert_same_rows(
        flagged_df, [(row[1], *flags) for row, flags in zip(rows, expected)]
    )


def test_config_toggles_rules_and_sets_thresholds(spark, rules):
    df = make_df(spark, SCHEMA, [("1", "t", 100, 60.0, "AA")] * 2)
    assert add_flags(df, Rules()).columns == df.columns
    assert add_flags(df, Rules(duplicate_check=True)).count() == 1
    low_threshold_rules = Rules(high_value_threshold=50)
    assert collect_rows(add_flags(df, low_threshold_rules).select(HIGH_VALUE_FLAG)) == [
        (1,),
        (1,),
    ]
    assert_same_rows(
        add_flags(df, replace(rules, duplicate_check=False)).select(
            FAST_TRANSACTIONS_FLAG
        ),
        [(0,), (1,)],
    )
    assert_same_rows(add_flags(df, rules).select(FAST_TRANSACTIONS_FLAG), [(0,)])


@pytest.mark.parametrize(
    "flag", [HIGH_VALUE_FLAG, FAST_TRANSACTIONS_FLAG, MULTI_STATE_FLAG]
)
def test_rule_flags_same_rows_alone_and_combined(spark, rules, awkward_dir, flag):
    rule_kwargs = {
        HIGH_VALUE_FLAG: {"high_value_threshold": rules.high_value_threshold},
        FAST_TRANSACTIONS_FLAG: {"fast_seconds": rules.fast_seconds},
        MULTI_STATE_FLAG: {"multi_state_check": True},
    }
    df = HISTORY.read(spark, awkward_dir)
    result_df = add_flags(df, Rules(duplicate_check=True, **rule_kwargs[flag]))
    assert result_df.columns == [*df.columns, flag]
    columns = ["cc_num", "trans_num", "unix_time", "amt", flag]
    assert_same_rows(
        result_df.select(columns), collect_rows(add_flags(df, rules).select(columns))
    )


def test_all_rules_share_a_single_shuffle(spark, rules, no_broadcast):
    df = make_df(
        spark, SCHEMA, [(str(card), "t", 100, 60.0, "AA") for card in range(50)]
    )
    assert get_executed_plan(add_flags(df, rules)).count("Exchange") == 1


def test_deduplicates_on_raw_strings_before_casting(spark, rules, schema):
    columns = ("source_file", "cc_num", "unix_time", "amt", "is_fraud", "state")
    ddl = ", ".join(f"{name} string" for name in columns)
    rows = [
        ("a", "1", "5", "20000", "0", None),
        ("b", "1", "5", "20000", "0", ""),
        ("b", "1", "5", "2e4", "0", ""),
    ]
    assert_same_rows(
        screen(make_df(spark, ddl, rows), rules, schema).select(
            HIGH_VALUE_FLAG, FAST_TRANSACTIONS_FLAG
        ),
        [(1, 0), (1, 1)],
    )


def test_amount_anomalies_are_numerically_stable_for_large_similar_amounts(spark):
    amounts = [1e9 + n % 2 / 4 for n in range(10)] + [1e9 + 1]
    rows = [("1", at(f"2024-01-{day + 1:02}"), amt) for day, amt in enumerate(amounts)]
    anomalies_df = behaviour.find_amount_anomalies(
        make_df(spark, f"cc_num string, {EVENT_TIME_COL} timestamp, amt double", rows)
    )
    assert_same_rows(
        anomalies_df.select("past_count", "z_score"),
        [(10, 0.875 / (0.125 * (10 / 9) ** 0.5))],
    )
