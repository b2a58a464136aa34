"""Small edge-case tables with many ties, boundary values, duplicates, gaps and malformed strings.

All people, card numbers and corrupt values here are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from cardsift.layout import EXPORT_FIELDS, EVENT_TIME_COL
from cardsift.sources import tables
from tests.support import add_parquet_file, at

HOUR, DAY = 3600, 86_400

# Seconds between a card's transactions, covering both sides of every query threshold.
TIME_GAPS = (0, 0, 0, 1, 9, 10, 11, 299, 300, 301, 900, HOUR - 1, HOUR, HOUR + 1)
LONG_TIME_GAPS = (DAY - 1, DAY, 2 * DAY, 2 * DAY + 1, 9 * DAY, 30 * DAY, 30 * DAY + 1)
AMOUNTS = (
    -5.0,
    0.0,
    0.005,
    0.5,
    1.005,
    2.675,
    2.99,
    3.0,
    10.0,
    25.0,
    99.99,
    100.0,
    200.0,
    250.0,
)
LARGE_AMOUNTS = (1000.0, 10_000.0, 10_000.01, 20_000.0, 20_000.5)
CARDS = (
    "0042",
    "00420000",
    "Z9",
    "a1",
    "é7",
    "😀8",
    "～9",
    *(f"99000000000000{n:02}" for n in range(24)),
)
HOT_CARD = "9900000000000000"
CATEGORIES = (
    "007",
    "food/drink",
    "fee=late",
    "fuel ",
    "fuel",
    "Fuel",
    "saúde",
    "desconhecido",
)
MERCHANTS = (
    "Café Um",
    "Café Um",
    " CAFÉ  um ",
    'The "Two"',
    "Three | Outlet",
    "back\\slash",
    "Desconhecido",
    "x" * 3000,
    *(f"Shop {n}" for n in range(9)),
)
COORDINATES = (
    (40.5, -70.2),
    (40.6, -70.25),
    (41.0, -71.0),
    (42.2, -71.0),
    (-33.9, 151.2),
    (33.9, -28.8),
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, -70.0),
    (40.0, 0.0),
    (999.0, 999.0),
)
BIRTH_DATES = (
    "1980-02-29",
    "2004-02-29",
    "1994-03-01",
    "1901-12-31",
    "2030-01-01",
    "1990-13-40",
    "1990-1-1",
    None,
)
BAD_INTEGERS = (
    " 1 ",
    "+1",
    "007",
    "-0",
    "1.0",
    "1,200",
    "2147483648",
    "Y",
    " ",
    "\t1",
    "١",
)
BAD_DECIMALS = (
    " 5.5 ",
    "+.5",
    "5.",
    "1e2",
    "12,50",
    "$5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    " ",
)
BAD_DATES = (
    "2024-09-31",
    "2023-02-29",
    "15/10/2024",
    "2024-3-01",
    " 2024-03-01",
    "0000-01-01",
)
BAD_TIMES = ("24:00:00", "7:15:00", "23:59:60", "10:15", "10:15:00.5", "10:15:00 ")


def history_rows(seed: int = 1, count: int = 900) -> list[dict]:
    """Generate skewed history: one card has a third of the rows and one row has 120 duplicates."""
    rng = random.Random(seed)
    last_event_times = {card: at("2024-02-27 22:00:00") for card in CARDS}
    rows = []
    for i in range(count):
        card = HOT_CARD if i % 3 == 0 else rng.choice(CARDS)
        last_event_times[card] += timedelta(
            seconds=rng.choice(LONG_TIME_GAPS if rng.random() < 0.06 else TIME_GAPS)
        )
        # The first cards form a chain, linked alternately by a shared SSN and a shared address.
        card_index = CARDS.index(card)
        house_number = (card_index + 1) // 2 if card_index < 9 else card_index
        home_coords, merchant_coords = (
            rng.choice(COORDINATES[: rng.choice((2, 2, None))]) for _ in range(2)
        )
        row = {
            "ssn": f"900-00-{card_index // 2 if card_index < 12 else card_index:04}",
            "cc_num": card,
            "gender": rng.choice(("F", "M", "f", None)),
            "street": f"{house_number} {rng.choice(('Lane',) * 5 + ('Row',))}",
            "city": "Dweplo",
            "state": rng.choice(
                (
                    "AA",
                    "Não informado",
                    "AA" if card_index % 3 else "aa",
                    "AA" if card_index % 4 else "BB",
                )
            ),
            "zip": rng.choice((1234, 1234, None)),
            "lat": home_coords[0],
            "long": home_coords[1],
            "dob": rng.choice(BIRTH_DATES),
            "trans_num": f"t{rng.randrange(count * 2)}",
            "unix_time": int(last_event_times[card].timestamp())
            + rng.choice((0,) * 12 + (-7,)),
            "amt": rng.choice(LARGE_AMOUNTS if rng.random() < 0.03 else AMOUNTS),
            "is_fraud": rng.choice(
                (
                    0,
                    0,
                    0,
                    0,
                    0,
                    2,
                    1 if card_index % 5 != 1 else 0,
                    int(merchant_coords[0] < 40),
                )
            ),
            "merchant": rng.choice(MERCHANTS[: rng.choice((2, None))]),
            "merch_lat": merchant_coords[0],
            "merch_long": merchant_coords[1],
            EVENT_TIME_COL: last_event_times[card],
            "category": rng.choice(CATEGORIES),
        }
        for column in ("ssn", "street", "trans_num", "unix_time", EVENT_TIME_COL):
            if rng.random() < 0.05:
                row[column] = None
        rows.append(row)
    restated_rows = [row | {"amt": 77.0, "is_fraud": 1} for row in rng.sample(rows, 20)]
    duplicated_row = next(
        row
        for row in rows[count // 2 :]
        if row["is_fraud"] == 1 and None not in row.values()
    )
    steady_rows = [
        rows[1]
        | {
            "cc_num": "steady",
            "amt": 0.1,
            EVENT_TIME_COL: at(f"2024-03-01 00:{n:02}:00"),
        }
        for n in range(14)
    ]
    spike_row = steady_rows[0] | {
        "amt": 50.0,
        EVENT_TIME_COL: at("2024-03-02 00:00:00"),
    }
    rows += [
        *rng.sample(rows, 40),
        *restated_rows,
        *[duplicated_row] * 120,
        *steady_rows,
        spike_row,
    ]
    rng.shuffle(rows)
    return rows


def make_delivery_rows(seed: int = 2) -> list[dict]:
    """Generate raw delivery rows. One file has a third of them, and another is mostly invalid."""
    rng = random.Random(seed)
    rows = []
    for history_row in history_rows(seed, 600):
        event_time: datetime = history_row[EVENT_TIME_COL] or at("2024-03-01 00:00:00")
        row = {
            column: (
                None if history_row.get(column) is None else str(history_row[column])
            )
            for column in EXPORT_FIELDS
        }
        row |= {
            "trans_date": f"{event_time:%Y-%m-%d}",
            "trans_time": f"{event_time:%H:%M:%S}",
            "acct_num": "77",
        }
        row["source_file"] = rng.choice(
            ("big.csv", "big.csv", "a.csv", "A.csv", "b c.csv", "bad.csv")
        )
        row["delivered_at"] = event_time + timedelta(
            seconds=rng.choice((-DAY, 0, 3 * DAY, 3 * DAY + 1, 20 * DAY))
        )
        malformed_values = {
            "amt": BAD_DECIMALS,
            "lat": BAD_DECIMALS,
            "trans_date": BAD_DATES,
            "trans_time": BAD_TIMES,
        }
        malformed_values |= dict.fromkeys(
            ("is_fraud", "unix_time", "zip"), BAD_INTEGERS
        )
        for column in EXPORT_FIELDS:
            if rng.random() < (0.2 if row["source_file"] == "bad.csv" else 0.012):
                row[column] = rng.choice(
                    (None, "", *malformed_values.get(column, (" ",)))
                )
        rows.append(row)
    base_row = rows[0] | {
        "source_file": "one.csv",
        "cc_num": "0042",
        "amt": "5.0",
        "is_fraud": "0",
    }
    reformatted_row = base_row | {"source_file": "two.csv", "amt": "5.00"}
    return [
        *rows,
        base_row,
        reformatted_row,
        reformatted_row,
        base_row | {"source_file": "void.csv", "cc_num": ""},
    ]


def landing_lines(deliveries: list[dict]) -> list[dict]:
    """Generate landing file lines, with varying headers, ragged rows and non-delivery files."""

    def quote_field(text: str) -> str:
        return (
            '"' + text.replace('"', '\\"') + '"' if "|" in text or '"' in text else text
        )

    def format_line(values: list[str | None]) -> str:
        return "|".join(quote_field(value or "") for value in values)

    single_timestamp_header = [
        EVENT_TIME_COL if column == "trans_date" else column
        for column in EXPORT_FIELDS
        if column != "trans_time"
    ]
    headers_by_file = {
        "plain.csv": EXPORT_FIELDS,
        "reversed +50%.csv": EXPORT_FIELDS[::-1],
        "one_time.csv": single_timestamp_header,
        "all_times.csv": [EVENT_TIME_COL, *EXPORT_FIELDS, "terminal", "AMT", "a|b"],
        "narrow.csv": ["amt", "cc_num", "is_fraud", "trans_date"],
        "upper.CSV": EXPORT_FIELDS,
        "partial.csv.tmp": EXPORT_FIELDS,
        "old.csv/plain.csv": EXPORT_FIELDS,
    }
    lines_by_file = {
        "only_header.csv": [format_line(EXPORT_FIELDS)],
        "notes.txt": ['an "open quote', ""],
    }
    for file_index, (file_name, header) in enumerate(headers_by_file.items()):
        timestamped_rows = (
            row | {EVENT_TIME_COL: "2024-11-05 06:07:08"}
            for row in deliveries[file_index * 60 :][:60]
        )
        body = [
            format_line([row.get(column) for column in header])
            for row in timestamped_rows
        ]
        lines_by_file[file_name] = [
            format_line(header),
            *body,
            "",
            "   ",
            "short|line",
            body[0] + "|x|y",
            format_line(header),
            body[1],
        ]
    return [
        {"file_name": file_name, "line_no": 10 * line_index - 30, "line": text}
        for file_name, lines in lines_by_file.items()
        for line_index, text in enumerate(lines)
    ]


def label_updates(history: list[dict], seed: int = 3) -> list[dict]:
    """Generate label updates, including conflicting, tied, duplicate, early and unmatched ones."""
    rng = random.Random(seed)
    sampled_rows = rng.sample(history, 90)
    updates = []
    for i in range(200):
        row = rng.choice(sampled_rows)
        delay = rng.choice(
            (-1, 0, 0, 7 * DAY, 7 * DAY + 1, 30 * DAY, 30 * DAY + 1, 91 * DAY)
        )
        has_decision_time = row[EVENT_TIME_COL] and i % 11
        updates.append(
            {
                "update_id": rng.randrange(1000) * 1000 + i,
                "trans_num": rng.choice((row["trans_num"],) * 10 + (None, "nowhere")),
                "is_fraud": rng.choice((0, 1, 1, 2, None)),
                "decided_at": (
                    row[EVENT_TIME_COL] + timedelta(seconds=delay)
                    if has_decision_time
                    else None
                ),
                "received_at": at("2024-09-01 00:00:00") - timedelta(days=i),
                "origin": ("chargeback", "analyst", None)[i % 3],
            }
        )
    return updates + updates[:40]


def make_status_log_rows(history: list[dict], seed: int = 4) -> list[dict]:
    """Generate card status events, including card replacement chains.

    Some events share a timestamp with other events or with transactions.
    """
    rng = random.Random(seed)
    timestamped_rows = [
        row for row in history if row[EVENT_TIME_COL] and row["cc_num"] != "Z9"
    ]
    events = [
        (
            row["cc_num"],
            row[EVENT_TIME_COL] + timedelta(seconds=rng.choice((0, 0, 1))),
            status,
            None,
        )
        for row in rng.sample(timestamped_rows, 60)
        for status in rng.sample(
            ("active", "active", "Active", "blocked"), rng.choice((1, 2))
        )
    ]
    chain = ["never listed", *CARDS[8:]]
    replacements = [
        *zip(chain[1:], chain),
        ("a1", "é7"),
        ("é7", "a1"),
        ("0042", "a1"),
        ("😀8", "😀8"),
    ]
    replacements += [(f"heir {n}", CARDS[10]) for n in range(40)] + [("heir 0", "a1")]
    events += [
        (card, at("2020-01-01 00:00:00"), "active", previous_card)
        for card, previous_card in replacements
    ]
    closed_at = at("2024-12-01 00:00:00")
    events += [(card, closed_at, "closed", None) for card in (HOT_CARD, *CARDS[:3])]
    events += [
        (CARDS[0], closed_at, "active", None),
        (CARDS[1], at("2100-01-01"), "closed", None),
    ]
    columns = ("event_id", "cc_num", "effective_at", "status", "previous_cc_num")
    credit_limits = (None, 100.0, 250.0, 1000.0)
    return [
        dict(zip(columns, (event_id, *event)), credit_limit=rng.choice(credit_limits))
        for event_id, event in enumerate(events)
    ]


def provider_reports(history: list[dict], seed: int = 5) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "trans_num": rng.choice(
                (row["trans_num"],) * 6 + ("", f"p{rng.randrange(9)}")
            ),
            "cc_num": rng.choice((row["cc_num"],) * 9 + ("",)),
            EVENT_TIME_COL: rng.choice(
                ("2024-03-01 05:59:59", "2024-03-01 06:00:00", "2024-03-01", "", None)
            ),
            "category": rng.choice((row["category"], "", None)),
            "amt": rng.choice((str(row["amt"]),) * 40 + BAD_DECIMALS),
            "is_fraud": rng.choice((str(row["is_fraud"]),) * 40 + BAD_INTEGERS),
            "merchant": rng.choice((*MERCHANTS[8:11], "", None)),
            "channel": rng.choice(("web", " ", "", None)),
        }
        for row in rng.sample(history, 250)
    ]


def make_registry_rows() -> list[dict]:
    entries = [
        (9, "café um", "Late"),
        (2, "CAFÉ UM  ", "Early"),
        (3, "shop  1", None),
        (4, "Shop 1", "Late"),
    ]
    entries += [
        (5, "Shop 2", "Early"),
        (6, "Never used", "Idle"),
        (7, "Shop 3", "early"),
    ]
    return [
        dict(zip(("merchant_id", "merchant", "merchant_group"), entry))
        for entry in entries
    ]


def make_billing_rows(history: list[dict], seed: int = 6) -> list[dict]:
    rng = random.Random(seed)
    cards = sorted({row["cc_num"] for row in history})
    billing_days = (None, -1, 0, 1, 2, 15, 30, 31, 32)
    return [
        {
            "billing_id": billing_id,
            "cc_num": rng.choice(cards),
            "billing_day": rng.choice(billing_days),
        }
        for billing_id in range(2 * len(cards))
    ]


def make_all_tables() -> dict[tables.Table, list[dict]]:
    history = history_rows()
    deliveries = make_delivery_rows()
    return {
        tables.HISTORY: history,
        tables.DELIVERIES: deliveries,
        tables.LANDING_LINES: landing_lines(deliveries),
        tables.PROVIDER_REPORTS: provider_reports(history),
        tables.LABEL_UPDATES: label_updates(history),
        tables.CARD_STATUS_LOG: make_status_log_rows(history),
        tables.MERCHANT_REGISTRY: make_registry_rows(),
        tables.CARD_BILLING: make_billing_rows(history),
    }


def write_table_slice(data_dir: Path, slice_index: int, num_slices: int) -> None:
    """Add one file to each table, containing one of `num_slices` interleaved slices of its rows."""
    for table, rows in make_all_tables().items():
        add_parquet_file(table, data_dir, rows[slice_index::num_slices])


def write_tables(data_dir: Path) -> None:
    for slice_index in range(3):
        write_table_slice(data_dir, slice_index, 3)
