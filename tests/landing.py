"""Small landing tables for tests. IDs auto-increment in insertion order."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodtape.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return dt.date(2023, 12, 31) + dt.timedelta(days=number)


def at(day_number: int, hours: float = 12) -> dt.datetime:
    return dt.datetime.combine(day(day_number), dt.time(), dt.UTC) + dt.timedelta(
        hours=hours
    )


def epoch_millis(day_number: int, hours: float = 0) -> int:
    return round(at(day_number, hours).timestamp() * 1000)


class LandingWriter:
    """Buffers rows and flushes them to a new Parquet file per table on each ``land`` call."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._waiting = defaultdict(list)
        self._ids = defaultdict(lambda: count(1))
        self._files = count()

    def land(self) -> str:
        file_index = next(self._files)
        for table, schema_ddl in SCHEMAS.items():
            rows = self._waiting.pop(table, [])
            if rows or file_index == 0:
                fields = (column.split(" ") for column in schema_ddl.split(", "))
                schema = pa.schema(
                    [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
                )
                folder = self.folder / f"{table}.parquet"
                folder.mkdir(parents=True, exist_ok=True)
                # Spark ignores underscore-prefixed files, so a stream never reads a partial write.
                temp_path = folder / "_draft"
                pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
                temp_path.rename(folder / f"{file_index}.parquet")
        return str(self.folder)

    def add(self, table: str, **cells) -> int:
        key_column = SCHEMAS[table].split(" ")[0]
        row = {key_column: next(self._ids[table]), **cells}
        self._waiting[table].append(row)
        return row[key_column]

    def run(self, mode: str, day_number: int, hours: float = 21) -> int:
        return self.add(
            "collection_runs", run_mode=mode, started_at=at(day_number, hours)
        )

    def holiday(self, calendar: str, day_number: int) -> None:
        self.add("market_holidays", calendar=calendar, holiday_date=day(day_number))

    def series(self, kind: str, **cells) -> int:
        return self.add(
            "series_catalog", **{"series_code": kind, "kind": kind, **cells}
        )

    def board(self, **cells) -> int:
        return self.add("boards", **cells)

    def payload(self, feed: str, series_id: int, run_id: int, body, **cells) -> int:
        """Add a raw payload, serializing ``body`` as JSON unless it is a string or None."""
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        cells = {
            "page_no": 1,
            "fetched_at": at(1),
            "http_status": 200,
            "body": text,
            **cells,
        }
        return self.add(
            "raw_payloads", feed=feed, series_id=series_id, run_id=run_id, **cells
        )

    def bar(self, series_id: int, run_id: int, day_number: int, close, **cells) -> int:
        cells = {"bar_date": day(day_number), "close_price": close, **cells}
        return self.add("market_bars", series_id=series_id, run_id=run_id, **cells)

    def observe(self, series_id: int, day_number: int, value, **cells) -> int:
        cells = {
            "obs_value": value,
            "origin": "live",
            "loaded_at": at(day_number, 22),
            **cells,
        }
        return self.add(
            "observations", series_id=series_id, obs_date=day(day_number), **cells
        )

    def tick(self, series_id: int, quoted_at, price, **cells) -> int:
        cells = {"price": price, "received_at": quoted_at or at(1), **cells}
        return self.add("ticks", series_id=series_id, quoted_at=quoted_at, **cells)

    def file(self, board_id: int, folder: str, name: str, text: str) -> int:
        cells = {"folder": folder, "file_name": name, "file_text": text}
        return self.add("csv_files", board_id=board_id, **cells)
