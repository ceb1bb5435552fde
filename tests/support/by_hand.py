"""Pure-Python reference implementation of the service's business rules.

It favours clarity over speed, processing one file, one run and one supply at a time.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from fractions import Fraction

from lowmark.functions.cells import NULL_TOKENS
from lowmark.operators.sheets import LEVEL_SHEET_LAYOUT
from lowmark.schemas import DELIVERY_LINE_SCHEMA, Schema
from lowmark.sources.xlsx import UnreadableWorkbookError, iter_active_sheet_rows
from tests.support.frames import read_table


def report_date(text: str | None) -> date | None:
    match = re.match(r"([0-9]{2}).([0-9]{2}).([0-9]{4})", text or "", re.DOTALL)
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def parse_sheet_number(text: str | None) -> int | None:
    if not re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", text or ""):
        return None
    number = math.ceil(Fraction(text))
    return number if -(2**31) <= number < 2**31 else None


def cells_to_record(cells: list, schema: Schema) -> dict:
    padded = [None if cell in NULL_TOKENS else cell for cell in cells] + [None] * len(
        schema
    )
    return {
        name: parse_sheet_number(cell) if data_type == "int" else cell
        for (name, data_type), cell in zip(schema.items(), padded)
    }


def supply(row: dict) -> tuple:
    return row["serial_number"], row["goods_type"]


def fill_goods_types(lines: list[dict]) -> list[dict]:
    type_by_name = {}
    for line in lines:
        if line["goods_name"] is not None and line["goods_type"] is not None:
            type_by_name.setdefault(line["goods_name"], line["goods_type"])
    return [
        (
            line | {"goods_type": type_by_name.get(line["goods_name"])}
            if line["goods_type"] is None
            else line
        )
        for line in lines
    ]


@dataclass
class Service:
    """In-memory service state, with the snapshot and delivery histories in ingestion order."""

    catalog: dict[str, str]
    snapshots: list[dict]
    deliveries: list[dict]
    status: dict[tuple, dict] = field(default_factory=dict)
    stored: dict[tuple, dict] = field(default_factory=dict)
    threshold: int = 0
    keys_in_files: set[tuple] = field(default_factory=set)

    @classmethod
    def from_tables(cls, tables_dir: str, with_state: bool = False) -> "Service":
        def read_sorted(name: str, column: str) -> list[dict]:
            return sorted(read_table(tables_dir, name), key=lambda row: row[column])

        catalog = read_table(tables_dir, "supply_catalog")
        service = cls(
            {row["goods_type"]: row["level_column"] for row in catalog},
            [
                row | {"report_date": report_date(row["report_time"])}
                for row in read_sorted("consumable_levels", "snapshot_id")
            ],
            [
                row | {"file_name": None, "row_idx": None}
                for row in read_sorted("past_delivery_data", "delivery_id")
            ],
        )
        if with_state:
            service.status = {
                supply(r): r for r in read_table(tables_dir, "deliver_status")
            }
            service.stored = {
                supply(r): r for r in read_table(tables_dir, "product_level")
            }
            service.threshold = 30
        return service

    def load(self, files: list[dict], by_arrival: bool = False) -> list[dict]:
        """Append the rows of valid files to the histories, and return each file with its verdict."""

        def count_keys(rows: list[dict]) -> Counter:
            pairs = ((row["report_time"], row["serial_number"]) for row in rows)
            return Counter(pair for pair in pairs if None not in pair)

        history_keys = set(count_keys(self.snapshots))
        seen_file_keys = self.keys_in_files
        verdicts = []
        for file in sorted(
            files, key=lambda f: (by_arrival and f["arrived_at"], f["file_name"])
        ):
            verdict, rows = _parse_file(file)
            if rows and file["folder"] == "levels":
                key_counts = count_keys(rows)
                if any(count > 1 for count in key_counts.values()):
                    verdict = "repeated_key"
                elif history_keys & key_counts.keys():
                    verdict = "already_loaded"
                elif seen_file_keys & key_counts.keys():
                    verdict = "clashes_with_file"
                seen_file_keys |= key_counts.keys()
            if verdict == "ok":
                (
                    self.snapshots if file["folder"] == "levels" else self.deliveries
                ).extend(rows)
            row_count = None if rows is None else len(rows)
            outcome = {
                "verdict": verdict,
                "data_rows": row_count,
                "size_bytes": len(file["content"]),
            }
            verdicts.append(file | outcome)
        self.deliveries = fill_goods_types(self.deliveries)
        return verdicts

    def serve(self, tables_dir: str, start: datetime) -> list[dict]:
        """Run at ``start`` and at each later input arrival, and return the dispatch events."""
        files, requests, settings = (
            read_table(tables_dir, name)
            for name in ("inbox_files", "status_requests", "threshold_settings")
        )
        arrivals = defaultdict(lambda: defaultdict(list), {start: defaultdict(list)})
        rearms = [row for row in requests if row["request_type"] == "rearm"]
        for rows, time_column in (
            (files, "arrived_at"),
            (rearms, "requested_at"),
            (settings, "set_at"),
        ):
            for row in rows:
                arrivals[max(row[time_column], start)][time_column].append(row)

        events, pending, day, threshold, is_first_run = (
            [],
            {},
            start.date(),
            30,
            not self.status,
        )
        for event_time, batch in sorted(arrivals.items()):
            for key in filter(
                lambda key: None not in key, map(supply, batch["requested_at"])
            ):
                self.status.pop(key, None)
                self._register({key: None}, [])
            self.load(batch["arrived_at"], by_arrival=True)
            for row in sorted(
                batch["set_at"], key=lambda s: (s["set_at"], s["setting_id"])
            ):
                threshold = row["threshold"]
            is_first_run &= event_time == start or (event_time.date(), threshold) == (
                day,
                self.threshold,
            )
            previous_pending, day = (
                pending if event_time.date() == day else {}
            ), event_time.date()
            evaluated = {
                supply(row): row
                for row in self.run(day, threshold, is_first_run, continuous=True)
            }
            pending = {key: row for key, row in evaluated.items() if _is_pending(row)}
            event_fields = {"event_time": event_time, "threshold": threshold}
            for key in pending.keys() ^ previous_pending.keys():
                action = "issued" if key in pending else "withdrawn"
                level = evaluated[key][self.catalog[key[1]]]
                events.append(
                    evaluated[key] | event_fields | {"action": action, "level": level}
                )
        return events

    def run(
        self, day: date, threshold: int, first=False, as_loaded=False, continuous=False
    ):
        """Execute one run and return its dispatch list, or all supplies if ``continuous``."""

        def filter_by_load_date(rows: list[dict]) -> list[dict]:
            return [row for row in rows if not as_loaded or row["load_date"] <= day]

        lines = fill_goods_types(filter_by_load_date(self.deliveries))
        by_device = defaultdict(list)
        for row in filter_by_load_date(self.snapshots):
            if row["serial_number"] is not None and (row["report_date"] or day) <= day:
                by_device[row["serial_number"]].append(row)
        latest, last_readings = {}, {}
        for serial, rows in by_device.items():
            rows.sort(
                key=lambda row: (
                    row["report_date"].toordinal() if row["report_date"] else 0
                )
            )
            latest[serial] = rows[-1]
            for goods_type, column in self.catalog.items():
                if levels := [row[column] for row in rows if row[column] is not None]:
                    last_readings[serial, goods_type] = levels[-1]

        self._register(last_readings, lines)
        threshold_changed, self.threshold = threshold != self.threshold, threshold
        threshold_changed &= not (first or continuous)
        exempt_serials = {line["serial"] for line in lines} if first else set()
        if first and not continuous:
            self._store(last_readings, day)
        for (serial, goods_type), row in self.status.items():
            level = latest.get(serial, {}).get(self.catalog.get(goods_type))
            updated_today = row["last_update_date"] == day
            if threshold_changed and updated_today and _is_pending(row):
                row["need_refill"] = 0
            if threshold_changed or not updated_today:
                row["need_refill_count"] = (
                    row["need_refill_count"] + 1 if row["need_refill"] else 0
                )
            elif continuous:
                row["need_refill_count"] *= row["need_refill"]
            if threshold_changed or not updated_today or continuous:
                is_low = level is not None and level < threshold
                row["need_refill"] = int(is_low and serial not in exempt_serials)
            stored_level = self._level(row)
            if level is not None and stored_level is not None and level > stored_level:
                row["need_refill_count"] = 0
            row["last_update_date"] = day
        if not threshold_changed:
            self._store(last_readings, day)
        return [
            latest[row["serial_number"]] | row | {"product_level": self._level(row)}
            for row in self.status.values()
            if (continuous or _is_pending(row)) and row["serial_number"] in latest
        ]

    def saved_state(self) -> list[dict]:
        snapshot_counts = Counter(row["serial_number"] for row in self.snapshots)
        delivery_counts = Counter(row["serial"] for row in self.deliveries)
        return [
            row
            | {"product_level": self._level(row)}
            | {
                "snapshots": snapshot_counts[serial],
                "delivery_lines": delivery_counts[serial],
            }
            for (serial, _), row in self.status.items()
        ]

    def _level(self, row: dict) -> int | None:
        return self.stored.get(supply(row), {}).get("product_level")

    def _register(self, supplies: dict, lines: list[dict]) -> None:
        goods_names = {
            (line["serial"], line["goods_type"]): line["goods_name"]
            for line in lines[::-1]
        }
        for serial, goods_type in supplies.keys() - self.status.keys():
            self.status[serial, goods_type] = {
                "serial_number": serial,
                "goods_type": goods_type,
                "last_update_date": None,
                "goods_name": goods_names.get((serial, goods_type)),
                "need_refill": 0,
                "need_refill_count": 0,
            }

    def _store(self, last_readings: dict, day: date) -> None:
        for (serial, goods_type), level in last_readings.items():
            self.stored[serial, goods_type] = {
                "serial_number": serial,
                "goods_type": goods_type,
                "last_update_date": day,
                "product_level": level if level >= 0 else None,
            }


def _is_pending(row: dict) -> bool:
    return (row["need_refill"], row["need_refill_count"]) == (1, 0)


def _parse_file(file: dict) -> tuple[str, list[dict] | None]:
    name = file["file_name"]
    if name == ".DS_Store" or "imported_" in name:
        return "skipped", None
    try:
        rows = {
            index: cells
            for index, cells in iter_active_sheet_rows(file["content"])
            if cells[0]
        }
    except UnreadableWorkbookError:
        return "unreadable", None
    if file["folder"] == "deliveries":
        schema, common_fields = DELIVERY_LINE_SCHEMA, {"delivery_id": None}
        rows = {index: cells for index, cells in rows.items() if cells[0] != "序号"}
    else:
        report_time = (
            cells_to_record(rows[1], {"label": "string", "time": "string"})["time"]
            if 1 in rows
            else "0"
        )
        schema, common_fields = LEVEL_SHEET_LAYOUT, {
            "report_time": report_time,
            "report_date": report_date(report_time),
        }
        rows = {index: cells for index, cells in rows.items() if index >= 3}
    file_metadata = {"file_name": name, **common_fields}
    return "ok", [
        cells_to_record(cells, schema) | file_metadata | {"row_idx": index}
        for index, cells in rows.items()
    ]
