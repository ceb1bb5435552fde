"""Generate a small test dataset with a high density of edge cases.

All names, addresses, phone numbers and corrupt files are synthetic. Unlike in real exports, ids
are not ordered by load date, and the data is heavily skewed towards one serial and one product.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from lowmark.catalog import DEFAULT_CATALOG
from lowmark.operators.sheets import LEVEL_SHEET_LAYOUT
from lowmark.schemas import DELIVERY_LINE_SCHEMA
from lowmark.sources.tables import TABLE_SCHEMAS
from tests.support.frames import write_table
from tests.support.workbooks import LEVEL_HEADER, build_workbook

TODAY = date(2024, 3, 29)
DAYS = [TODAY + timedelta(days=offset) for offset in range(-45, 3)]

CATALOG = {
    "black_level": "黑",
    "cyan_level": "藍",
    "yellow_level": "黃",
    "roller_level": "roller",
    "staple_level": "it's a {staple}",
}
GOODS_TYPES = [*CATALOG.values(), "drum kit", ""]
SERIALS = [f"QZ{n:02d}" for n in range(16)] + [
    "007",
    "qz01",
    "",
    "機器𠀀",
    "A\\'B",
    "QZ001",
]
MISTYPED_SERIALS = [
    "7",
    " qz02 ",
    "QZ0",
    "QZ1",
    "QZ011",
    "QZ0001",
    "QX03",
    "機器",
    "機器𠀁",
    "0",
    "ZQ01",
    "far",
]
CUSTOMERS = ["Acme", "acme", "Acme ", "Ｚeta", "𠀀 Ltd", "Café", "Café", "", None]
PLACES = [
    " north ",
    'the "annex"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "",
    None,
]
PRODUCTS = ["Black Toner"] * 5 + [
    "black toner",
    "藍色碳粉匣",
    "Roller",
    "Kit ",
    "",
    "New",
    None,
]
BAD_TIMES = [
    "0",
    None,
    "3/5/2024 8:00",
    "02/30/2024",
    "01/01/0000",
    "０1/01/2024",
    "01/01/0001",
]
BAD_DAYS = [
    None,
    "pending",
    "2024/03/01",
    "2024-02-30",
    "2024-3-1",
    "0000-01-01",
    "2025-01-01",
]
BAD_LEVELS = [None, None, None, -1, -2, 0, 255, 101, 2**31 - 1, -(2**31)]
BAD_HEADINGS = [None, "", "Floor", " CYAN-level "]
BAD_NUMBERS = [
    *(
        "N/A",
        "",
        None,
        "low",
        "45%",
        " 12 ",
        "29.5",
        "29.0",
        "-0.5",
        "-1.5",
        "1e2",
        "+5",
        "5.",
    ),
    *(
        ".5",
        "１２",
        "7\n",
        "\t7",
        "2147483647.1",
        "-2147483648.9",
        "000000000000030",
        "100.01",
    ),
    "29.00000000000000000001",
]


def write_tables(folder: Path, seed: int) -> None:
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    _assign_random_ids(rng, snapshots, "snapshot_id")
    deliveries = [_generate_delivery(rng) for _ in range(420)]
    deliveries += [dict(line) for line in deliveries[:1] * 25 + deliveries[:10]]
    _assign_random_ids(rng, deliveries, "delivery_id")
    supplies = [
        (serial, goods_type)
        for serial in [*SERIALS, "XXXXXXXXXX", "GONE"]
        for goods_type in GOODS_TYPES
    ]
    recent_dates = [TODAY, TODAY, TODAY - timedelta(days=1), TODAY - timedelta(days=5)]

    tables = {
        "consumable_levels": snapshots,
        "past_delivery_data": deliveries,
        "deliver_status": [
            (
                *supply,
                rng.choice([*recent_dates, None]),
                rng.choice(["Kit", None, None, ""]),
            )
            + (rng.randint(0, 1), rng.choice([0, 0, 1, 7]))
            for supply in rng.sample(supplies, 110)
        ],
        "product_level": [
            (
                *supply,
                rng.choice(recent_dates),
                rng.choice([None, 0, 5, 29, 30, 60, 100]),
            )
            for supply in rng.sample(supplies, 110)
        ],
        "status_requests": _generate_requests(rng, supplies),
        "run_schedule": _generate_schedule(rng),
        "supply_catalog": list(CATALOG.items()),
        "level_sheet_rows": _flatten_sheets(_generate_level_sheets(rng, snapshots)),
        "delivery_sheet_rows": _flatten_sheets(_generate_delivery_sheets(rng)),
        "inbox_files": _generate_inbox(rng, snapshots),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
    write_table(folder, "threshold_settings", _generate_settings(rng))


def write_empty_tables(folder: Path, seed: int) -> None:
    for name in TABLE_SCHEMAS:
        rows = DEFAULT_CATALOG.supplies.items() if name == "supply_catalog" else []
        write_table(folder, name, rows)


def _assign_random_ids(rng: random.Random, rows: list[dict], column: str) -> None:
    for row, row_id in zip(rows, rng.sample(range(-(10**6), 10**6), len(rows))):
        row[column] = row_id


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for serial in [*SERIALS, None, *["XXXXXXXXXX"] * 8]:
        level_columns = [
            "black_level",
            *rng.sample([*CATALOG, "grey_level", "magenta_level"], 4),
        ]
        levels = {name: rng.randint(0, 100) for name in level_columns}
        max_daily_usage = rng.choice([1, 2, 3, 3, 14])
        device = {"serial_number": serial, **_generate_location(rng)}
        offline_from = rng.choice([TODAY, TODAY, DAYS[20]])
        for day in DAYS[rng.choice([0, 0, 0, 25]) : rng.choice([None, None, None, 33])]:
            for name, level in levels.items():
                is_refilled = level < 35 and rng.random() < 0.15
                remaining_level = max(0, level - rng.randint(-1, max_daily_usage))
                levels[name] = (
                    rng.choice([100, 90, level + 30])
                    if is_refilled
                    else remaining_level
                )
            if rng.random() < 0.03:
                device |= _generate_location(rng)
            for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 1, 2])):
                report_time = day.strftime(
                    rng.choice(["%m/%d/%Y 07:00"] * 6 + ["%m-%d-%Y", "%m\n%d𠀀%Y"])
                )
                rows.append(
                    {
                        **device,
                        **{
                            n: _maybe_edge_case(rng, 0.1, BAD_LEVELS, v)
                            for n, v in levels.items()
                        },
                        "report_time": _maybe_edge_case(
                            rng, 0.05, BAD_TIMES, report_time
                        ),
                        "load_date": day
                        + timedelta(days=_maybe_edge_case(rng, 0.2, [-2, 1, 4, 25], 0)),
                        "usage_count_date": min(day, offline_from).strftime(
                            "%m/%d/%Y 06:00"
                        ),
                    }
                )
    rows.append({"serial_number": "UNDATED", "report_time": "0", "black_level": 3})
    rows[-1]["load_date"] = TODAY
    return rows + [dict(rows[-2]) for _ in range(60)]


def _generate_location(rng: random.Random) -> dict:
    return {
        "customer_name": rng.choice(CUSTOMERS + ["Acme"] * 6),
        "country": rng.choice(["XA", "xa", None]),
        "region": rng.choice(["北區", "南區", None]),
        "site": rng.choice(PLACES),
        "building": rng.choice(PLACES),
        "floor": rng.choice(["1", "01", "B2", None]),
        "product_model_name": rng.choice(["Mono 1"] * 5 + ["Colour 2", None]),
        "asset_number": rng.choice([*map(str, range(14)), None]),
    }


def _generate_delivery(rng: random.Random) -> dict:
    order_date = rng.choice(DAYS) - timedelta(days=rng.choice([0, 0, 20, 70, 130]))
    arrival_date = order_date + timedelta(days=rng.choice([-3, 0, 1, 2, 2, 5, 20]))
    serial = _maybe_edge_case(
        rng,
        0.15,
        [*MISTYPED_SERIALS, None],
        rng.choice(SERIALS[7:] + ["XXXXXXXXXX"] * 7),
    )
    product = rng.choice(PRODUCTS)
    return {
        "load_date": order_date + timedelta(days=rng.choice([0, 0, 3, 30, 100])),
        "serial": serial,
        "company_name": _maybe_edge_case(rng, 0.02, CUSTOMERS, f"Owner of {serial}"),
        "order_date": _maybe_edge_case(rng, 0.1, BAD_DAYS, f"{order_date} 00:00:00"),
        "arrive_date": _maybe_edge_case(rng, 0.1, BAD_DAYS, str(arrival_date)),
        "goods_receiver_name": rng.choice(["Pat", "Sam", None]),
        "address": rng.choice(PLACES),
        "goods_receiver_phone": rng.choice(["000-555-0100", None]),
        "goods_name": product,
        "quantity": rng.choice([1, 1, 1, 2, 0, -1, None, 2**31 - 1]),
        "goods_type": (
            None if product == "New" or rng.random() < 0.35 else rng.choice(GOODS_TYPES)
        ),
    }


def _generate_requests(rng: random.Random, supplies: list[tuple]) -> list[tuple]:
    candidate_keys = [*supplies, (None, "黑"), ("QZ01", None)] * 2 + [
        ("QZ01", "黑")
    ] * 40
    requests = [
        (
            n,
            datetime(2024, 3, 29, 8, n),
            rng.choice(["lookup", "rearm", "Rearm", None]),
            *supply,
        )
        for n, supply in enumerate(
            [*rng.sample(candidate_keys, 56), (None, "黑"), ("QZ01", None)]
        )
    ]
    return requests + requests[:8]


def _generate_schedule(rng: random.Random) -> list[tuple]:
    ids = rng.sample(range(1000), 200)
    runs = []
    threshold = 30
    for index, day in enumerate(sorted(rng.sample(DAYS, 22))):
        run_ids = sorted(
            ids.pop() for _ in range(rng.choice([1, 1, 2, 4]) if index else 3)
        )
        for run_id in run_ids:
            threshold = _maybe_edge_case(rng, 0.45, [20, 30, 40, 60], threshold)
            runs.append((run_id, day, threshold))
    return runs


def _generate_settings(rng: random.Random) -> list[tuple]:
    """Generate threshold settings timestamped before, on and after ``TODAY``.

    Some share a timestamp with another setting or with a file arrival.
    """
    hours = [-30, -2, *rng.choices(range(24), k=6), 8.25, 8.25, 31, 80, 85]
    return [
        (
            setting_id,
            datetime(2024, 3, 29) + timedelta(hours=hour),
            rng.choice([2, 20, 30, 30, 40, 60]),
        )
        for setting_id, hour in enumerate(rng.sample(hours, len(hours)))
    ]


def _generate_level_sheets(rng: random.Random, history: list[dict]) -> dict[str, list]:
    def generate_device_row(serial: str | None) -> list:
        cells = {
            n: _maybe_edge_case(rng, 0.5, BAD_NUMBERS, str(rng.randint(0, 60)))
            for n in LEVEL_SHEET_LAYOUT
        }
        cells |= _generate_location(rng) | {"serial_number": serial}
        cells["customer_name"] = _maybe_edge_case(
            rng, 0.1, ["", None, "N/A", " "], "Acme"
        )
        return [*cells.values(), "extra"][: rng.choice([9, 12, 46, 46, 47])]

    sheets = {}
    for number in range(24):
        existing_snapshot = rng.choice(history)
        report_time = (
            f"03/{rng.choice([20, 29, 29, 30])}/2024 {rng.choice([8, 9, 10, 11])}:00"
        )
        banner = [
            "Data as of",
            _maybe_edge_case(rng, 0.2, [existing_snapshot["report_time"]], report_time),
        ]
        header = [
            _maybe_edge_case(rng, 0.02, BAD_HEADINGS, heading)
            for heading in LEVEL_HEADER
        ]
        serials = [
            existing_snapshot["serial_number"],
            *rng.choices([*SERIALS, "NEW1", "NEW2", "N/A"], k=3),
        ]
        sheets[
            f"{rng.choice(['a', 'B', 'ｚ', '𠀀', '_', '.', 'Imported_'])} [{number}]%20#.xlsx"
        ] = [
            ["Printed", "today"],
            _maybe_edge_case(
                rng,
                0.2,
                [None, ["", report_time], ["Data as of"], ["N/A", "N/A"]],
                banner,
            ),
            _maybe_edge_case(
                rng, 0.2, [None, header[:40], [*header, None, " ", "Level"]], header
            ),
            *map(generate_device_row, serials[: rng.choice([0, 2, 3, 4])]),
            rng.choice([None, [], ["End of report"]]),
        ]
    return sheets


def _generate_delivery_sheets(rng: random.Random) -> dict[str, list]:
    def generate_delivery_row() -> list:
        line = _generate_delivery(rng) | {
            "quantity": _maybe_edge_case(rng, 0.5, BAD_NUMBERS, "1")
        }
        line["serial"] = _maybe_edge_case(
            rng, 0.2, ["序号", "序號", "N/A", "", "NEW1"], line["serial"]
        )
        line["goods_name"] = _maybe_edge_case(
            rng, 0.3, ["New", "Newer", "null"], line["goods_name"]
        )
        return [line.get(name) for name in DELIVERY_LINE_SCHEMA][
            : rng.choice([3, 14, 14, 14])
        ]

    return {
        f"sent {n}.xlsx": [["序号"], None, *(generate_delivery_row() for _ in range(9))]
        for n in range(5)
    }


def _flatten_sheets(sheets: dict[str, list]) -> list[tuple]:
    return [
        (name, index, cells)
        for name, rows in sheets.items()
        for index, cells in enumerate(rows)
        if cells is not None or index > 2
    ]


def _generate_inbox(rng: random.Random, history: list[dict]) -> list[tuple]:
    files = []
    folders = {
        "levels": _generate_level_sheets(rng, history),
        "deliveries": _generate_delivery_sheets(rng),
    }
    for folder, sheets in folders.items():
        contents = {name: build_workbook(rows) for name, rows in sheets.items()}
        sample = next(iter(contents.values()))
        contents |= {
            ".DS_Store": b"litter",
            "x_imported_a.xlsx": sample,
            "copy {1}*?.xlsx": sample,
            "~$open.xlsx": b"lock",
            "cut off.xlsx": sample[:-40],
            "empty.xlsx": b"",
            "blank.xlsx": build_workbook([]),
        }
        for name, content in contents.items():
            files.append(
                (name, folder, datetime(2024, 3, 29, rng.randrange(24)), content)
            )
    return files
