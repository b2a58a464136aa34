"""Test block expiry and join strategy in the card block backtest, using synthetic transactions."""

import re

import pytest

from cardsift.detection.blocking import backtest_card_blocks
from cardsift.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

SCHEMA = "cc_num string, unix_time int, amt double, is_fraud int"


def test_blocks_are_never_broadcast(spark, rules):
    fraud_rows = [(f"card{n}", n * SECONDS_PER_HOUR, 20_000.0, 1) for n in range(50)]
    result_df = backtest_card_blocks(make_df(spark, SCHEMA, fraud_rows), rules)
    expected = [(hours, 50, 50, 50, 0, 1_000_000.0, 0.0) for hours in (1, 24, 72)]
    assert_same_rows(collect_rows(result_df), expected)
    assert set(re.findall(r"(\w+Join) \[cc_num", get_executed_plan(result_df))) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("start", [-1, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY - 1])
def test_block_declines_each_transaction_once_across_day_boundaries(
    spark, rules, start
):
    offsets = [
        SECONDS_PER_HOUR - 1,
        SECONDS_PER_HOUR + 20,
        SECONDS_PER_DAY - 1,
        2 * SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY - 20,
        3 * SECONDS_PER_DAY,
    ]
    rows = [
        ("a", start, 20_000.0, 1),
        ("b", start + 1, 5.0, 0),
        ("a", start - 20, 7.0, 0),
    ]
    rows += [("a", start + offset, 1.0, 0) for offset in offsets]
    expected = [
        (hours, 1, 1, 1, n, 20_000.0, float(n))
        for hours, n in ((1, 1), (24, 3), (72, 5))
    ]
    assert_same_rows(
        backtest_card_blocks(make_df(spark, SCHEMA, rows), rules), expected
    )
