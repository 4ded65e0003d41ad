"""Small synthetic source tables that cover edge cases.

They include skew (one product, user, session and name has a third of the rows), heavy duplication,
ties, hours and days with no events, timestamps around a DST transition, and malformed text.
"""

import csv
import io
import random
from datetime import timedelta

from tests.support import CSV_HEADER, at, make_event, message

# DST starts on the second of these days, both in the test session's time zone and in New York.
START = at("2024-03-09 00:00")
ACTIVE_HOURS = [*range(0, 9), *range(23, 34), 47, 48, *range(98, 104), *range(120, 125)]
BAD_TIMES = [
    None,
    "",
    "2024-03-09 01:00:00",
    "2024-02-30 01:00:00 UTC",
    "2024-03-09 24:00:00 UTC",
    "2024-3-9 01:00:00 UTC",
    " 2024-03-09 01:00:00 UTC",
    "2024-03-09 01:00:00 utc",
]
PRODUCTS = [*range(1, 61), -3, 7650118, 2**63 - 1]
NAMES = [
    None,
    "",
    " mug ",
    "Mug",
    "mug",
    'a,"b"\\',
    "two\r\nlines\r",
    "é",
    "é",
    "😀",
    "￮",
]


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(11)
    return {
        "shop_events": _generate_events(rng, 1500),
        "event_messages": _records(rng),
        "export_lines": _generate_csv_lines(rng, damaged=False),
        "damaged_lines": _generate_csv_lines(rng, damaged=True),
        "view_snapshot": _generate_snapshot_rows(rng),
        "sink_batches": _generate_batch_rows(rng),
        "product_catalog": [
            (product, _skewed_choice(rng, "Oskavo linen throw", [*NAMES, "9"]))
            for product in [*map(str, range(10, 70)), "007", "1", "x", ""]
        ],
        "catalog_updates": [
            (
                number,
                _skewed_choice(rng, "1", [None, "7", "007", "12", "new", ""]),
                rng.choice(NAMES),
            )
            for number in rng.sample(range(-5, 500), 60)
        ],
    }


def _skewed_choice(rng, hot_value, values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng):
    seconds = rng.choice([0, 600, 1800, 3599, rng.randrange(3600), rng.randrange(3600)])
    return START + timedelta(
        hours=_skewed_choice(rng, 26, ACTIVE_HOURS), seconds=seconds
    )


def _generate_events(rng, count: int) -> list[dict]:
    event_types = (
        ["view"] * 10
        + ["cart"] * 3
        + ["purchase"] * 2
        + ["remove_from_cart", "View", None]
    )
    category_codes = [None, "", "a", "a.b", "a.b.c", "a..c", ".a", "a.", "A.b", " a"]
    events = [
        make_event(
            _random_timestamp(rng),
            _skewed_choice(rng, 1, [*PRODUCTS, None]),
            rng.choice(event_types),
            category_id=rng.choice([None, 1104427000000000001, 1104427000000000002]),
            category_code=rng.choice(category_codes),
            brand=rng.choice([None, "", " ", "Émo", " émo ", 'x, "pro"', "\tx"]),
            price=rng.choice(
                [None, 0.0, -2.5, 9.99, 120.0, float("nan"), float("inf")]
            ),
            user_id=_skewed_choice(rng, 1, [*range(2, 30), None]),
            user_session=_skewed_choice(
                rng, "crawl", [*(f"s{n}" for n in range(25)), "", None]
            ),
        )
        for _ in range(count)
    ]
    for row in rng.sample(events, count // 20):
        row["event_time"] = rng.choice(BAD_TIMES)
    duplicate_event = make_event(START, 2, category_id=5, user_id=2, user_session="s1")
    return events + rng.sample(events, count // 10) + [duplicate_event] * (count // 10)


def _records(rng) -> list[tuple]:
    malformed_payloads = [
        None,
        b"",
        b"[]",
        b"null",
        b"ping",
        b"{}",
        message(START, 1)[:-1],
        b'{"a":"\xff"}',
    ]
    records = []
    for offset in range(900):
        event_time = _random_timestamp(rng)
        product = _skewed_choice(
            rng, 1, [*range(2, 14), "1", "01", " 1", "", None, {"id": 1}]
        )
        user = _skewed_choice(rng, 1, [2, 3, "3", "", None])
        value = message(
            event_time,
            product,
            user,
            rng.choice(["view"] * 9 + ["cart", "view ", None]),
        )
        if rng.random() < 0.08:
            value = rng.choice(
                [*malformed_payloads, value.replace(b" UTC", b""), value + value]
            )
        delay = rng.choice([0, 0, 0, 1.5, -20.0005, 600, 601, 5000, 200_000, 300_000])
        records.append(
            (
                offset,
                rng.choice([0, 0, 3]),
                event_time + timedelta(seconds=delay),
                value,
            )
        )
    for offset, timestamp in enumerate(
        ["2024-10-30 20:30", "2024-10-31 12:29", "2024-10-31 12:30"]
    ):
        records.append((1000 + offset, 0, at(timestamp), message(START, 1)))
        records.append(
            (offset, 8, at(timestamp) + timedelta(days=1), message(timestamp, 2))
        )
    for offset, timestamp in enumerate(
        ["2024-11-02 20:20", "2024-11-02 20:40", "2024-11-05 01:00"]
    ):
        records.append((offset, 5, at(timestamp), message(START, 1)))
        records.append((offset, 6, at(timestamp), message(timestamp, 1)))
    return records


def _generate_csv_lines(rng, damaged: bool) -> list[tuple]:
    numeric_edge_cases = [
        "x",
        " 1",
        "1.0",
        "1e3",
        "007",
        "9223372036854775808",
        "4,90",
        "NaN",
        "1e999",
    ]
    lines = []
    for row in _generate_events(rng, 300):
        if damaged and row["event_time"] not in BAD_TIMES:
            event_time = at(row["event_time"][:19])
            day = rng.choice(
                [f"{event_time.day}/{event_time.month}"] * 8
                + [f"{event_time:%d/%m}", "31/4"]
            )
            row = row | {"event_time": f"{day}/{event_time:%y\t%H:%M:%S}\tUTC"}
        if rng.random() < 0.15:
            field = rng.choice(["product_id", "category_id", "user_id", "price"])
            row = row | {field: rng.choice(numeric_edge_cases)}
        fields = [*row.values(), "extra"][: rng.choice([9] * 20 + [1, 8, 10])]
        lines.append(
            _format_csv_record(
                fields, rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
            )
        )
    lines += [CSV_HEADER, "event_time", "", ",,,,,,,,"]
    if damaged:
        lines = [
            _format_csv_record([line], csv.QUOTE_ALL) + rng.choice(["\r", ""])
            for line in lines
        ]
        lines += ['"9/3/24\r', "\r", '"', "2024-03-09 01:00:00 UTC,view,1,2,,,3,4,s"]
    file_names = ["a b+c%.csv", "_day=1.csv", "z.csv"]
    return [
        (_skewed_choice(rng, "z.csv", file_names), number, line)
        for number, line in enumerate(lines, 1)
    ]


def _format_csv_record(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_snapshot_rows(rng) -> list[tuple]:
    counts = [
        "1",
        "1",
        "2",
        "2",
        "3",
        "0",
        "-4",
        "3.7",
        "-0.5",
        " 12 ",
        "1e2",
        "",
        "NaN",
        "1,204",
    ]
    rows = []
    for hour in [-49, -48, -25, -24, -1, 0, 1, 3, 12, 25, 26, 27]:
        start = START + timedelta(hours=hour)
        for product in rng.sample(
            [*map(str, PRODUCTS), "007", "x", ""], rng.choice([3, 40])
        ):
            end = rng.choice(
                [str(start + timedelta(hours=1))] * 30 + ["NaT", START.isoformat()]
            )
            written_at = f"{start + timedelta(minutes=rng.randrange(99)):%Y-%m-%dT%H:%M:%S}+00:00"
            rows.append((str(start), end, product, rng.choice(counts), written_at))
    return rows + [("2024-03-32 00:00:00", "2024-03-32 01:00:00", "1", "5", "2099")]


def _generate_batch_rows(rng) -> list[tuple]:
    rows = []
    for run_id, batch_ids in {2: [0, 9, 10], 9: [0, 1], 10: [0, 3, 4]}.items():
        for batch_id in batch_ids:
            products = ["1", "2", "007", "", *([None] if batch_id in (0, 4) else [])]
            for hour in (26, 27, 28):
                window = [START + timedelta(hours=hour + offset) for offset in (0, 1)]
                for product in rng.sample(products, 4 if None in products else 3):
                    row = (run_id, batch_id, *window, product, rng.randrange(1, 4))
                    rows += [row] * rng.choice([1, 1, 2])
    null_product_row = (9, 2, START, START + timedelta(hours=1), None, 1)
    return [*rows, null_product_row]
