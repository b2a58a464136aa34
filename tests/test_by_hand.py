"""Report tests on small synthetic datasets with hand-computed results: boundaries, ties, nulls."""

import math
from datetime import date, datetime, timedelta

import pytest

from cardsift import catalog
from cardsift.layout import (
    EVENT_TIME_COL,
    UNKNOWN_CATEGORY,
    UNKNOWN_MERCHANT,
    UNKNOWN_PLACE,
)
from cardsift.sources.datasets import read_dataset
from cardsift.sources.tables import (
    ALL_TABLES,
    CARD_BILLING,
    CARD_STATUS_LOG,
    DELIVERIES,
    HISTORY,
    LABEL_UPDATES,
    MERCHANT_REGISTRY,
    PROVIDER_REPORTS,
)
from tests.support import add_parquet_file, assert_same_rows

START = datetime(2024, 1, 1)
HOUR, DAY = 3600, 86_400


def after(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_payment(seconds=0, **overrides):
    defaults = {
        "cc_num": "a",
        "amt": 10.0,
        "is_fraud": 0,
        "merchant": "m",
        "category": "fuel",
    }
    return {
        **defaults,
        "trans_num": f"t{seconds}",
        EVENT_TIME_COL: after(seconds),
        **overrides,
    }


def delivered(trans_num, **overrides):
    defaults = {
        "source_file": "f",
        "delivered_at": START,
        "cc_num": "a",
        "amt": "1",
        "is_fraud": "0",
    }
    return {**defaults, "trans_num": trans_num, **overrides}


def log(*events):
    """Build card status log rows from (card, seconds, status[, credit limit]) tuples."""
    return [
        (n, card, after(time), *rest) for n, (card, time, *rest) in enumerate(events)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, tables, **options):
        for table in ALL_TABLES:
            add_parquet_file(table, tmp_path, tables.get(table, []))
        return catalog.discover_queries()[name].run(spark, str(tmp_path), **options)

    return run_query


def test_credit_limit_breaches(run):
    charges = [
        (0, 100.0),
        (1, 0.01),
        (1, 0.01),
        (2, -50.0),
        (3, 70.0),
        (5, 1.0),
        (31 * DAY, 150.0),
    ]
    history = [make_payment(time, amt=amt) for time, amt in charges] + [
        make_payment(None, amt=999.0)
    ]
    limits = log(
        ("a", 0, "active", 1.0), ("a", 0, "active", 100.0), ("a", 5, "active", 200.0)
    )
    result_df = run(
        "credit_limit_breaches", {HISTORY: history, CARD_STATUS_LOG: limits}
    )
    assert_same_rows(result_df, [("a", "2024-01", after(1), 2, 20.01)])


def test_statements_start_on_billing_day_clamped_to_month_end(run):
    # Day offsets 29, 30, 58 and 59 are 30 and 31 January, and 28 and 29 February.
    history = [make_payment(day * DAY, amt=60.0) for day in (29, 30, 58, 59)]
    tables = {
        HISTORY: history,
        CARD_STATUS_LOG: log(("a", 0, "active", 100.0)),
        CARD_BILLING: [(1, "a", 5), (2, "a", 31), (3, "a", 32), (4, "a", None)],
    }
    expected = [("a", date(2024, 1, 31), after(58 * DAY), 1, 20.0)]
    assert_same_rows(run("statement_limit_breaches", tables), expected)


def test_unbacked_refunds(run):
    history = [
        make_payment(0, amt=0.3),
        make_payment(1, amt=-0.1),
        make_payment(2, amt=-0.2),
        make_payment(3, amt=-5.0),
    ]
    history += [
        make_payment(3, amt=-5.0),
        make_payment(4, amt=-1.0, merchant=UNKNOWN_MERCHANT),
    ]
    history += [
        make_payment(9, merchant="tie", amt=amt, trans_num=str(amt))
        for amt in (-7.0, 7.0)
    ]
    result_df = run("unbacked_refunds", {HISTORY: history})
    assert_same_rows(result_df.select("trans_num", "balance_cents"), [("t3", -500)])


def test_card_block_response(run):
    cards = ("late", "already", "reopened", "never")
    history = [
        make_payment(t * HOUR, cc_num=card, is_fraud=1)
        for card in cards
        for t in (10, 12, 12)
    ]
    events = log(
        ("late", 12 * HOUR, "blocked"),
        ("already", HOUR, "closed"),
        ("reopened", HOUR, "blocked"),
        ("reopened", HOUR, "active"),
    )
    result_df = run("card_block_response", {HISTORY: history, CARD_STATUS_LOG: events})
    expected = [
        ("late", after(12 * HOUR), 2.0, 10.0, 10.0),
        ("already", after(HOUR), 0.0, 0.0, 20.0),
        ("reopened", None, None, 20.0, 0.0),
        ("never", None, None, 20.0, 0.0),
    ]
    assert_same_rows(result_df.drop("first_fraud_at"), expected)


def test_delivery_calendar_detects_stalled_feed(run):
    row_counts = {**dict.fromkeys(range(6), 6), 7: 3, 8: 4, 9: 9, 10: 10}
    rows = [
        delivered("t", delivered_at=after(day * DAY))
        for day, n in row_counts.items()
        for _ in range(n)
    ]
    result_df = run("delivery_calendar", {DELIVERIES: rows}, as_of=date(2024, 1, 14))
    first_week = ["unknown"] * 6 + ["missing"]
    second_week = ["short", "usual", "usual", "swollen", "missing", "missing", "usual"]
    assert [
        row.verdict for row in result_df.orderBy("day").collect()
    ] == first_week + second_week


def test_erasure_cutoff_depends_only_on_as_of_date(run):
    history = [make_payment(cc_num=card, gender="F") for card in "ab"]
    events = log(("a", 0, "closed"), ("b", 1, "closed"))
    tables = {HISTORY: history, CARD_STATUS_LOG: events}
    result_df = run("erase_closed_cardholders", tables, as_of=date(2024, 12, 31))
    expected = [("erased-0", None, True), ("b", "F", False)]
    assert_same_rows(result_df.select("cc_num", "gender", "erased"), expected)


def test_merchant_spellings(run):
    names = ["Café X"] * 2 + ["café  x ", "B", "b", "alone"]
    result_df = run(
        "merchant_spellings", {HISTORY: [make_payment(merchant=name) for name in names]}
    )
    assert_same_rows(result_df, [("café  x ", 1, "Café X", 2), ("b", 1, "B", 1)])


def test_restated_fraud_by_category(run):
    history = [
        make_payment(0),
        make_payment(1, is_fraud=1),
        make_payment(2, is_fraud=1),
        make_payment(3, trans_num=None),
    ]
    updates = [
        (1, "t0", 0, START),
        (2, "t0", 1, START),
        (3, "t1", 0, START),
        (4, "t1", 1, None),
    ]
    updates += [(5, "t2", None, START), (6, None, 1, START)]
    result_df = run(
        "restated_fraud_by_category", {HISTORY: history, LABEL_UPDATES: updates}
    )
    assert_same_rows(result_df, [("fuel", 4, 2, 1, 1, 2, 50.0, 50.0)])


def test_restated_fields(run):
    rows = [
        delivered("x", city="A"),
        delivered("x", amt="2", city=""),
        delivered("y"),
        delivered("y"),
    ]
    rows += [delivered(None, amt="3"), delivered(None, amt="4")]
    assert_same_rows(
        run("restated_fields", {DELIVERIES: rows}), [("amt", 1, 0), ("city", 0, 1)]
    )


def test_unrepaired_transactions(run):
    rows = [delivered("mended", amt="x"), delivered("mended"), delivered("", amt="x")]
    rows += [delivered("lost", cc_num="", source_file=file) for file in "ba"]
    assert_same_rows(
        run("unrepaired_transactions", {DELIVERIES: rows}), [("lost", 2, "a", START)]
    )


def test_provider_label_scores(run):
    history = [make_payment(n, is_fraud=label) for n, label in enumerate((1, 0, 1, 0))]
    provider_labels = [
        ("t0", "1"),
        ("t0", "0"),
        ("t1", " 1"),
        ("t2", "0"),
        ("t3", "1.0"),
        ("t9", "1"),
    ]
    reports = [
        {"trans_num": id_, "is_fraud": label, "channel": "web"}
        for id_, label in provider_labels
    ]
    reports.append({"trans_num": "t3", "is_fraud": "0"})
    result_df = run(
        "provider_label_scores", {HISTORY: history, PROVIDER_REPORTS: reports}
    )
    assert_same_rows(
        result_df, [("web", 3, 1, 1, 1, 0.5, 0.5), ("unknown", 1, 0, 0, 0, None, None)]
    )


def test_verdict_reliability(run):
    updates = [(1, "t", 1, START, after(DAY), "bank")] * 2 + [
        (2, "t", 0, START, after(DAY), None)
    ]
    updates += [
        (3, "u", 1, START, after(2 * DAY), "bank"),
        (4, "u", None, START, START, "bank"),
    ]
    result_df = run("verdict_reliability", {LABEL_UPDATES: updates})
    assert_same_rows(
        result_df, [("bank", 2, 2, 1, 1.5, 50.0), ("unknown", 1, 0, 0, 1.0, 0.0)]
    )


def test_impossible_travel(run):
    # A degree of latitude is 111.19 km, which takes just under 445 seconds at 900 km/h.
    positions = [
        (0, 10.0),
        (444, 11.0),
        (889, 12.0),
        (890, 0.0),
        (891, 999.0),
        (892, 12.5),
    ]
    history = [
        make_payment(time, merch_lat=lat, merch_long=5.0) for time, lat in positions * 2
    ]
    expected = [("a", "t444", "t0", after(444), 444, 6371 * math.pi / 180)]
    assert_same_rows(run("impossible_travel", {HISTORY: history}), expected)


def test_double_charges(run):
    history = [
        make_payment(0),
        make_payment(0),
        make_payment(300),
        make_payment(601),
        make_payment(601, trans_num="z"),
    ]
    history += [
        make_payment(5, amt=10.01),
        make_payment(6, trans_num=None),
        make_payment(700, trans_num="t0"),
    ]
    result_df = run("double_charges", {HISTORY: history})
    expected = [("t300", "t0", 300), ("z", "t601", 0)]
    assert_same_rows(
        result_df.select("trans_num", "previous_trans_num", "gap_seconds"), expected
    )


def test_fraud_episodes(run):
    max_gap = 48 * HOUR
    history = [
        make_payment(time, is_fraud=1)
        for time in (0, 0, max_gap, 2 * max_gap + 1, None)
    ]
    history += [make_payment(max_gap, is_fraud=2), make_payment(max_gap + 1)]
    expected = [
        ("a", START, after(max_gap), 2, 20.0, 1),
        ("a", after(2 * max_gap + 1), after(2 * max_gap + 1), 1, 10.0, 0),
    ]
    assert_same_rows(run("fraud_episodes", {HISTORY: history}), expected)


def test_common_point_of_purchase(run):
    fraud_times = {"edge": 30 * DAY, "too late": 30 * DAY + 1, "same time": 0}
    history = [
        make_payment(t, cc_num=card, is_fraud=1, merchant="x")
        for card, t in fraud_times.items()
    ]
    history += [make_payment(0, cc_num=card) for card in (*fraud_times, "safe", "edge")]
    assert_same_rows(
        run("common_point_of_purchase", {HISTORY: history}), [("m", 4, 1, 25.0)]
    )


def test_fraud_hotspots(run):
    sales = [
        (1.5, -70.2, 1),
        (2.0, -69.5, 0),
        (4.0, -69.5, 0),
        (0.0, -70.2, 1),
        (91.0, 1.0, 1),
    ]
    history = [
        make_payment(merch_lat=lat, merch_long=long, is_fraud=label)
        for lat, long, label in sales
    ]
    expected = [
        (1, -71, 1, 1, 2, 1, 50.0),
        (2, -70, 1, 0, 2, 1, 50.0),
        (4, -70, 1, 0, 1, 0, 0.0),
    ]
    assert_same_rows(run("fraud_hotspots", {HISTORY: history}), expected)


def test_fraud_patterns_with_a_lift_of_exactly_two(run):
    history = [make_payment(is_fraud=1, amt=200.0)] * 3 + [make_payment(amt=199.99)] * 3
    expected = [
        (category, None, None, period, "high", 3, 3, 2.0)
        for category in ("fuel", None)
        for period in ("Madrugada", None)
    ]
    assert_same_rows(run("fraud_patterns", {HISTORY: history}), expected)


def test_amount_drift(run):
    history = [make_payment(amt=9.99)] * 2 + [make_payment(category="only stored")]
    rows = [delivered("t", amt=amt, category="fuel") for amt in ("10", " 10", "x")]
    result_df = run("amount_drift", {HISTORY: history, DELIVERIES: rows})
    assert_same_rows(result_df, [("fuel", 2, 2, 0.4 * math.log(3))])


def test_reconcile_provider_reports(run):
    history = [make_payment(n) for n in range(4)] + [
        make_payment(4, merchant="not covered")
    ]
    provider_rows = [
        ("t0", "1e1", "x"),
        ("t1", "11", "1"),
        ("t2", None, "1"),
        ("t9", "1", "0"),
        ("", "1", "0"),
    ]
    reports = [
        {"trans_num": id_, "amt": amt, "is_fraud": label, "merchant": "m"}
        for id_, amt, label in provider_rows
    ]
    expected = [
        ("t0", 1, 1, "matched"),
        ("t1", 1, 1, "amount_differs"),
        ("t2", 1, 1, "label_differs"),
        ("t3", 1, 0, "history_only"),
        ("t9", 0, 1, "provider_only"),
    ]
    result_df = run(
        "reconcile_provider_reports", {HISTORY: history, PROVIDER_REPORTS: reports}
    )
    assert_same_rows(result_df, expected)


def test_cardholder_address_history(run):
    addresses = [
        (0, "A"),
        (1, "A"),
        (2, "A"),
        (2, "B"),
        (3, None),
        (5, "A"),
        (None, "C"),
    ]
    history = [
        make_payment(time, street=street, state="NY") for time, street in addresses
    ]
    history.append(make_payment(4, street="C", state=UNKNOWN_PLACE))
    expected = [
        ("a", 1, "A", "NY", START, after(2)),
        ("a", 2, "B", "NY", after(2), after(5)),
        ("a", 3, "A", "NY", after(5), None),
    ]
    assert_same_rows(run("cardholder_address_history", {HISTORY: history}), expected)


def test_blocking_policy_backtest(run):
    charges = [
        (0, 10_000.0, 0),
        (10, 1.0, 0),
        (19, 2.0, 1),
        (19, 2.0, 1),
        (30, -4.0, 0),
    ]
    charges += [(HOUR + 18, 10_001.0, 1), (HOUR + 19, 8.0, 0), (None, 99_999.0, 1)]
    history = [
        make_payment(t, unix_time=t, amt=amt, is_fraud=label)
        for t, amt, label in charges
    ]
    expected = [
        (hours, blocks, 1, 2, 1, 10_003.0, 8.0)
        for hours, blocks in ((1, 2), (24, 1), (72, 1))
    ]
    assert_same_rows(run("blocking_policy_backtest", {HISTORY: history}), expected)


def test_rule_change_impact(run, spark, tmp_path):
    rows = [delivered(f"t{n}") for n in range(6)] + [delivered("high", amt="2000")]
    rows += [
        delivered("", category="x"),
        delivered("decimal", is_fraud="1.0", category=""),
    ]
    result_df = run(
        "rule_change_impact", {DELIVERIES: rows}, job_dir=str(tmp_path / "job")
    )
    expected = [
        ("desconhecido", "published", "published", 6, 0, 0, 0),
        ("desconhecido", "published", "trimmed", 1, 0, 0, 1),
        ("desconhecido", "dropped", "published", 1, 1, 0, 0),
        ("x", "published", "dropped", 1, 0, 0, 0),
    ]
    assert_same_rows(result_df, expected)
    changed_df = read_dataset(spark, str(tmp_path / "job/changed")).select("trans_num")
    assert_same_rows(changed_df, [("high",), ("",), ("decimal",)])


def test_fraud_known_at_purchase(run):
    history = [
        make_payment(0),
        make_payment(0),
        make_payment(10),
        make_payment(20),
        make_payment(30, cc_num="b"),
    ]
    history += [
        make_payment(40),
        make_payment(40, trans_num=None, merchant=UNKNOWN_MERCHANT),
        make_payment(None),
    ]
    # (ID, label, decided, received). The third is a late-arriving older verdict and has no effect.
    verdicts = [
        ("t0", 1, 5, 10),
        ("t0", 0, 25, 30),
        ("t0", 1, 6, 35),
        ("t20", 1, None, 1),
    ]
    updates = [
        (n, *verdict[:2], *map(after, verdict[2:]))
        for n, verdict in enumerate(verdicts)
    ]
    result_df = run(
        "fraud_known_at_purchase", {HISTORY: history, LABEL_UPDATES: updates}
    )
    expected = [
        ("t0", 0, 0, 0, 0),
        ("t10", 1, 0, 1, 0),
        ("t20", 2, 1, 2, 1),
        ("t30", 0, 0, 3, 2),
        ("t40", 3, 1, 4, 1),
        (None, 3, 1, None, None),
    ]
    assert_same_rows(result_df.drop("cc_num", "merchant", EVENT_TIME_COL), expected)


REDELIVERED_ROWS = [
    delivered("a", zip=""),
    delivered("a", source_file="g", delivered_at=after(-DAY)),
    delivered("a", amt="1.0"),
    delivered("A"),
    delivered(""),
    delivered(None),
]


def test_duplicate_keys(run):
    assert_same_rows(
        run("duplicate_keys", {DELIVERIES: REDELIVERED_ROWS}), [("a", 3, 2, 2)]
    )


def test_drop_exact_copies(run):
    result_df = run("drop_exact_copies", {DELIVERIES: REDELIVERED_ROWS})
    expected = [
        ("a", after(-DAY), 2),
        ("a", START, 1),
        ("A", START, 1),
        (None, START, 2),
    ]
    assert_same_rows(
        result_df.select("trans_num", "first_delivered_at", "copies"), expected
    )


def test_multi_state_cards(run):
    states = {"a": ["ny", "NY", "NY", UNKNOWN_PLACE], "b": ["NY", UNKNOWN_PLACE]}
    history = [
        make_payment(cc_num=card, state=s, is_fraud=1)
        for card in states
        for s in states[card]
    ]
    assert_same_rows(
        run("multi_state_cards", {HISTORY: history}), [("a", 2, "NY,ny", 4, 4)]
    )


def test_consistency_violations(run):
    boundary_values = {
        "lat": 90.0,
        "long": -180.0,
        "unix_time": 1_704_067_200,
        "dob": "2024-01-01",
    }
    cases = [
        {},
        {"is_fraud": 2},
        {"is_fraud": 2, "lat": 90.5},
        {"unix_time": 1_704_067_201},
    ]
    cases += [
        {"dob": "2024-01-02"},
        {"dob": "2024-01-02", "cc_num": "b"},
        {"dob": "2030-02-30"},
    ]
    result_df = run(
        "consistency_violations",
        {HISTORY: [make_payment(**boundary_values | c) for c in cases]},
    )
    counts = {
        "label": (2, 1),
        "home_position": (1, 1),
        "clock": (1, 1),
        "birth_date": (2, 2),
    }
    assert_same_rows(
        result_df, [("merchant_position", 0, 0), *((r, *n) for r, n in counts.items())]
    )


def test_delivery_lateness(run):
    dates = ["2024-01-02", "2023-12-30", "2023-12-30", "2023-12-3", None]
    rows = [delivered("t", trans_date=day) for day in dates]
    rows.append(delivered("t", trans_date="2023-12-30", source_file="g"))
    assert_same_rows(
        run("delivery_lateness", {DELIVERIES: rows}),
        [(-1, 1, 1, 25.0), (2, 3, 2, 100.0)],
    )


def test_impute_missing_category(run):
    history = [make_payment(category=name) for name in ("b", "b", "Z", "Z", "a")]
    history += [make_payment(merchant=UNKNOWN_MERCHANT)]
    for merchant in ("m", "M", UNKNOWN_MERCHANT):
        history.append(make_payment(merchant=merchant, category=UNKNOWN_CATEGORY))
    result_df = run("impute_missing_category", {HISTORY: history}).drop(
        "trans_num", "amt"
    )
    unimputed_rows = [
        (merchant, UNKNOWN_CATEGORY, 0) for merchant in ("M", UNKNOWN_MERCHANT)
    ]
    assert_same_rows(result_df, [("m", "Z", 2), *unimputed_rows])


# Fifteen amounts of 0 and one of 16 give a mean of 1 and a sample standard deviation of 4.
SINGLE_OUTLIER_ROWS = [
    *[make_payment(amt=0.0)] * 12,
    *[make_payment(amt=0.0, is_fraud=1)] * 3,
]
SINGLE_OUTLIER_ROWS += [make_payment(amt=16.0, is_fraud=1)]


def test_outlier_filter_impact(run):
    expected = [(n, 1, 1, 16.0, 20.0) for n in (1, 2, 3)] + [
        (n, 0, 0, 0.0, 25.0) for n in (4, 5)
    ]
    assert_same_rows(
        run("outlier_filter_impact", {HISTORY: SINGLE_OUTLIER_ROWS}), expected
    )


def test_category_amount_outliers(run):
    history = [*SINGLE_OUTLIER_ROWS, make_payment(amt=1e6, category="alone")]
    result_df = run("category_amount_outliers", {HISTORY: history})
    assert_same_rows(result_df, [("t0", "a", "fuel", 16.0, 1, 3.75)])


def test_robust_amount_fences(run):
    amounts = [-5.1, -5.0, 1.0, 1.0, 2.0, 2.5, 3.0, 9.0, 9.1]
    result_df = run(
        "robust_amount_fences",
        {HISTORY: [make_payment(amt=a, is_fraud=1) for a in amounts]},
    )
    assert_same_rows(result_df, [("fuel", 9, 1.0, 2.0, 3.0, 1, 1, 2)])


def test_daily_fraud_trend(run):
    history = [
        make_payment(0, is_fraud=1),
        make_payment(DAY - 1),
        make_payment(8 * DAY),
        make_payment(None),
    ]
    daily_metrics = [
        (2, 1, 10.0, 50.0),
        *[(0, 0, 0.0, 50.0)] * 6,
        (0, 0, 0.0, None),
        (1, 0, 0.0, 0.0),
    ]
    expected = [
        (date(2024, 1, day), *metrics) for day, metrics in enumerate(daily_metrics, 1)
    ]
    assert_same_rows(run("daily_fraud_trend", {HISTORY: history}), expected)


def test_label_delay(run):
    history = [make_payment(0, trans_num=id_) for id_ in "abcd"] + [
        make_payment(40 * DAY, trans_num="a")
    ]
    verdicts = [("a", 1, 7), ("a", 1, 50), ("b", 1, -3), ("c", 1, 32), ("d", 0, 1)]
    updates = [
        (n, id_, label, after(days * DAY))
        for n, (id_, label, days) in enumerate(verdicts)
    ]
    result_df = run("label_delay", {HISTORY: history, LABEL_UPDATES: updates})
    assert_same_rows(result_df, [("2024-01", 3, 2, 2, 3, 13.0)])


def test_fraud_cube(run):
    history = [make_payment(0, state="NY", is_fraud=1), make_payment(None, state="NY")]
    monthly_metrics = {
        "2024-01": (1, 1, 1, 10.0, 100.0),
        "unknown": (1, 0, 1, 10.0, 0.0),
        None: (2, 1, 1, 20.0, 50.0),
    }
    expected = [
        (category, state, month, *metrics)
        for category in ("fuel", None)
        for state in ("NY", None)
        for month, metrics in monthly_metrics.items()
    ]
    assert_same_rows(run("fraud_cube", {HISTORY: history}), expected)


def test_fraud_by_weekday_hour(run):
    history = [
        make_payment(0, is_fraud=1),
        make_payment(HOUR - 1),
        *[make_payment(-1)] * 2,
        make_payment(None),
    ]
    result_df = run("fraud_by_weekday_hour", {HISTORY: history})
    assert result_df.count() == 168
    assert_same_rows(
        result_df.dropna(), [("Mon", 0, 2, 1, 50.0, 2.0), ("Sun", 23, 2, 0, 0.0, 0.0)]
    )


def test_fraud_by_age_gender(run):
    cardholders = [
        ("2004-01-01", "F"),
        ("2004-01-02", "F"),
        ("2024-01-02", None),
        ("2004-1-1", None),
    ]
    history = [make_payment(dob=dob, gender=gender) for dob, gender in cardholders]
    result_df = run("fraud_by_age_gender", {HISTORY: history}).drop(
        "total_fraud", "fraud_rate_pct"
    )
    assert_same_rows(
        result_df, [("20-29", "F", 1), ("10-19", "F", 1), ("unknown", "unknown", 2)]
    )


def test_fraud_by_distance(run):
    coordinates = {"lat": 10.0, "long": 5.0, "merch_long": 5.0}
    history = [
        make_payment(merch_lat=latitude, **coordinates)
        for latitude in (10.0, 11.0, 0.0, 91.0)
    ]
    result_df = run("fraud_by_distance", {HISTORY: history}).drop(
        "total_fraud", "fraud_rate_pct"
    )
    km_per_degree = 6371 * math.pi / 180
    assert_same_rows(
        result_df,
        [("0-10", 1, 0.0), ("50-200", 1, km_per_degree), ("unknown", 2, None)],
    )


def test_fraud_by_merchant_group(run):
    registry = [(2, "café x", "later"), (1, "CAFÉ X ", "first"), (3, "loner", None)]
    history = [
        make_payment(merchant=name)
        for name in ("Cafe\u0301  x", "café x", "loner", "stranger")
    ]
    result_df = run(
        "fraud_by_merchant_group", {HISTORY: history, MERCHANT_REGISTRY: registry}
    )
    expected = [("first", 1, 2), ("(none)", 1, 1), ("(unregistered)", 1, 1)]
    assert_same_rows(result_df.drop("total_fraud", "fraud_rate_pct"), expected)


def test_top_fraud_merchants(run):
    history = [
        make_payment(merchant=m, is_fraud=1)
        for m in (*"abcdefghijzz", UNKNOWN_MERCHANT)
    ]
    history += [make_payment(merchant="a", cc_num="b"), make_payment(merchant="A")]
    tied_rows = [
        ("fuel", rank, name, 1, 1, 1, 100.0) for rank, name in enumerate("bcdefghi", 3)
    ]
    expected = [
        ("fuel", 1, "z", 2, 2, 1, 100.0),
        ("fuel", 2, "a", 2, 1, 1, 50.0),
        *tied_rows,
    ]
    assert_same_rows(run("top_fraud_merchants", {HISTORY: history}), expected)


def test_card_profiles(run):
    placeholders = {"merchant": UNKNOWN_MERCHANT, "category": UNKNOWN_CATEGORY}
    history = [make_payment(DAY - 1), make_payment(DAY, amt=-4.0, category="Z")]
    history.append(make_payment(None, amt=0.0, **placeholders))
    history.append(make_payment(None, cc_num="b", is_fraud=1, **placeholders))
    expected = [
        ("a", 3, 0, 2.0, 10.0, after(DAY - 1), after(DAY), 2, 1, "Z"),
        ("b", 1, 1, 10.0, 10.0, None, None, 0, 0, None),
    ]
    assert_same_rows(run("card_profiles", {HISTORY: history}), expected)


def test_card_velocity(run):
    history = [
        make_payment(0),
        make_payment(0),
        make_payment(HOUR - 1, amt=-0.125),
        make_payment(HOUR),
        make_payment(DAY),
    ]
    result_df = run("card_velocity", {HISTORY: history}).drop(
        "cc_num", "trans_num", EVENT_TIME_COL, "amt"
    )
    expected = [
        (1, 1000, 1, 1000),
        (2, 987, 2, 987),
        (2, 987, 3, 1987),
        (1, 1000, 3, 1987),
    ]
    assert_same_rows(result_df, expected)


def test_card_testing(run):
    charges = [(0, 2.99), (1, 3.0), (2, 0.0), (5, 1.0)]
    charges += [(5, 100.0), (HOUR, 100.0), (HOUR + 1, 100.0)]
    result_df = run(
        "card_testing",
        {HISTORY: [make_payment(time, amt=amt) for time, amt in charges]},
    )
    assert_same_rows(result_df, [("a", "t3600", after(HOUR), 100.0, 2, START)])


def test_inactive_card_use(run):
    events = log(
        ("a", 1, "active"), ("a", 3, "active"), ("a", 3, "blocked"), ("a", 4, "active")
    )
    history = [make_payment(time) for time in (None, 0, 1, 3, 3, 4)]
    result_df = run("inactive_card_use", {HISTORY: history, CARD_STATUS_LOG: events})
    expected = [("t0", "unknown", None), *[("t3", "blocked", 2)] * 2]
    assert_same_rows(result_df.select("trans_num", "status", "event_id"), expected)


def test_screening_rule_scores(run):
    rows = [(0, 10_000.0, 1), (0, 10_000.0, 1), (9, 1.0, 0), (19, 10_000.01, 1)]
    history = [
        make_payment(t, unix_time=t, amt=amt, is_fraud=label, state="NY")
        for t, amt, label in rows
    ]
    expected = [
        ("high_value", 1, 0, 1, 1.0, 0.5),
        ("fast", 0, 1, 2, 0.0, 0.0),
        ("multi_state", 0, 0, 2, None, 0.0),
        ("any", 1, 1, 1, 0.5, 0.5),
    ]
    assert_same_rows(run("screening_rule_scores", {HISTORY: history}), expected)


def test_high_value_threshold_curve(run):
    history = [
        make_payment(amt=100.0, is_fraud=1),
        make_payment(amt=100.5),
        make_payment(amt=-1.0, is_fraud=1),
    ]
    no_alert_rows = [
        (threshold, 0, 0, 0.0, None, 0.0) for threshold in range(200, 20_001, 100)
    ]
    expected = [(0, 2, 1, 100.0, 0.5, 0.5), (100, 1, 0, 0.0, 0.0, 0.0), *no_alert_rows]
    assert_same_rows(run("high_value_threshold_curve", {HISTORY: history}), expected)


def test_fraud_risk_propagation(run):
    history = [make_payment(is_fraud=1), make_payment(), make_payment(cc_num="b")]
    history.append(make_payment(cc_num="c", merchant="n"))
    history.append(make_payment(cc_num="d", merchant=UNKNOWN_MERCHANT, is_fraud=1))
    card_scores = [("card", "a", 0.75), ("card", "b", 0.25), ("card", "c", 0.0)]
    result_df = run("fraud_risk_propagation", {HISTORY: history})
    assert_same_rows(
        result_df, [*card_scores, ("merchant", "m", 0.5), ("merchant", "n", 0.0)]
    )


def test_daily_close(run):
    history = [
        make_payment(trans_num=id_)
        for id_ in ("restated", "judged", "judged", None, None)
    ]
    rows = [delivered("restated", amt=amt) for amt in ("2", "3")]
    rows += [delivered("held", source_file="bad", amt=amt) for amt in ("1", "x")]
    updates = [
        (1, "judged", 1, after(2)),
        (2, "judged", 0, after(1)),
        (3, "restated", 0),
    ]
    result_df = run(
        "daily_close", {HISTORY: history, DELIVERIES: rows, LABEL_UPDATES: updates}
    )
    assert_same_rows(
        result_df, [("fuel", 3, 1, 1, 30.0), (UNKNOWN_CATEGORY, 1, 0, 0, 3.0)]
    )
