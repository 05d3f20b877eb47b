"""Generate a small random market dataset with many invalid values, ties and duplicates.

All data is synthetic, including the deliberately malformed responses and files.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from moodtape.sources.feeds import SPOT_RATE_HEADING
from moodtape.sources.tables import SLOTS
from tests.landing import LandingWriter, at, day, epoch_millis

SERIES = range(1, 8)
BOARDS = range(1, 15)
RUNS = range(1, 11)
TODAY = 404

_INVALID_NUMBERS = [
    None,
    "",
    "-",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1,5",
]
_INVALID_NUMBERS += [True, [1], {}]
_MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
_FILE_COLUMNS = {
    "btc_price.csv": ["price"],
    "eth_price.csv": ["price"],
    "xrp_price.csv": ["price"],
    "crypto_sentiment.csv": ["sentiment_value", "classification"],
    "nasdaq_index.csv": ["close_price"],
    "stock_sentiment.csv": ["sentiment_value"],
    "stock.csv": ["nasdaq", "sp500", "sentiment"],
    "vix_index.csv": ["close_price"],
    "coin_premium.csv": ["premium_percent"],
    "gold.csv": ["fx_rate", "premium_percent"],
    "coin.csv": ["crypto_sentiment", "bitcoin", "ripple"],
}
_UNEXPECTED_COLUMNS = ["", "Price", "date"]
_LEGACY_COLUMNS = ["btc", "price_btc_price", "sentiment_value", "classification"]
_HIDDEN_SERIES = [None, [], [None, "vix"], ["Bitcoin", "ripple", "ripple"]]


def land_messy_market(landing: LandingWriter, seed: int) -> str:
    """Write the dataset to the landing zone in three batches, with IDs in random order."""
    generator = _MarketGenerator(landing, random.Random(seed))
    generator.add_static_tables()
    for _ in range(3):
        generator.add_instalment()
        data_dir = landing.land()
    return data_dir


class _MarketGenerator:
    def __init__(self, landing: LandingWriter, rng: random.Random):
        self.landing = landing
        self.rng = rng
        self.ids = rng.sample(range(-1_000, 2**40), 20_000)

    def add_static_tables(self) -> None:
        landing, rng = self.landing, self.rng
        for run in RUNS:
            mode = (
                "full"
                if run in (2, 5)
                else rng.choice(["daily"] * 6 + ["full", "probe"])
            )
            landing.run(
                mode, TODAY - (len(RUNS) - run) * 2 // 3, rng.choice([0, 0, 9, 23.99])
            )
        for _ in range(30):
            landing.holiday(rng.choice(["north", "South"]), TODAY - rng.randrange(60))
        kinds = [
            "stock_sentiment",
            "crypto_sentiment",
            "stock_sentiment",
            "coin",
            "fx",
            "other",
        ]
        for kind in kinds:
            symbol = rng.choice(["A", "B", " ", "", None])
            landing.series(
                kind, symbol=symbol, calendar=rng.choice([None, "north", "south"])
            )
        landing.series("coin", series_id=99)
        for board in BOARDS:
            landing.board(
                **{f"{slot}_id": rng.choice([None, 1, *SERIES]) for slot in SLOTS},
                chart_period=rng.choice(["30", "90", "365", "all", "ALL", None]),
                hidden_series=rng.choice(_HIDDEN_SERIES),
            )
            for folder in ("site", "data", "backup", "old"):
                for name in _FILE_COLUMNS:
                    if self.chance(0.8):
                        landing.file(board + 1, folder, name, self.file_text(name))

    def add_instalment(self) -> None:
        landing, rng = self.landing, self.rng
        for _ in range(420):
            self.add_payload()
        for _ in range(160):
            bar_day = rng.choice([-19_000, *range(TODAY - 14, TODAY + 2)])
            run = rng.choice([*RUNS, 77])
            landing.bar(
                rng.choice(SERIES), run, bar_day, self.value(), bar_id=self.ids.pop()
            )
        for _ in range(300):
            obs_day = TODAY + 1 - rng.randrange(rng.choice([8, 60, 60, 60, 400]))
            landing.observe(
                rng.choice(SERIES),
                obs_day,
                self.value(),
                obs_id=self.ids.pop(),
                origin=rng.choice(["live", "live", "archive", "Live"]),
                loaded_at=at(
                    obs_day + rng.choice([-2, 0, 0, 1, 7, 8, 30]),
                    rng.choice([0, 9, 23.99]),
                ),
            )
        for _ in range(120):
            self.add_tick()

    def add_tick(self) -> None:
        # Seed the RNG from the tick ID so that a repeated ID produces an exact duplicate.
        tick_id = self.rng.randrange(400)
        rng = random.Random(tick_id + self.ids[0])
        quoted_at = at(
            TODAY - rng.choice([0, 1, 6, 7, 12, 20]), rng.choice([0, 6, 6.001, 23.99])
        )
        received_at = quoted_at + dt.timedelta(
            hours=rng.choice([-1, 0, 0.5, 3, 168, 168.001])
        )
        price = (
            rng.choice([*_MISSING_VALUES, 0.0, -1.0])
            if rng.random() < 0.1
            else rng.uniform(1, 9)
        )
        quoted_at = quoted_at if rng.random() < 0.95 else None
        series = rng.choice([1, 1, *SERIES])
        self.landing.tick(
            series, quoted_at, price, tick_id=tick_id, received_at=received_at
        )

    def add_payload(self) -> None:
        rng = self.rng
        feed, body = rng.choice(list(self.bodies().items()))
        text = body if isinstance(body, str) else json.dumps(body)
        if self.chance(0.15):
            malformed = [
                None,
                "",
                " \n",
                text[:-9],
                text + "]",
                text + " x",
                "null",
                "{}",
                "[]",
                "7",
            ]
            text = rng.choice(malformed)
        self.landing.payload(
            feed,
            rng.choice(SERIES),
            rng.choice([*RUNS, 2, 5, 77]),
            text,
            payload_id=self.ids.pop(),
            http_status=200 if self.chance(0.9) else rng.choice([None, 204, 500]),
            request_date=day(self.recent_day()) if self.chance(0.9) else None,
            fetched_at=at(self.recent_day(), rng.choice([0, 23.99])),
        )

    def bodies(self) -> dict[str, object]:
        number = self.number
        epoch = self.epoch
        records = self.records

        def make_rate_row() -> str:
            date = day(self.recent_day())
            dotted = [f"{date:%Y.%m.%d}", f" {date.year}.{date.month}.{date.day}"] * 3
            cells = [
                self.rng.choice([*dotted, "2025.02.30", "1999.12.31"]),
                f"<b>{number()}</b>",
            ]
            cells = cells[: self.rng.choice([0, 1, 2, 2, 2, 2, 2])]
            return (
                "<tr><th>d</th>"
                + "".join(f"<TD id=x>{cell}</td>" for cell in cells)
                + "</tr>"
            )

        rates = "".join(make_rate_row() for _ in range(self.rng.randrange(16)))
        scores = records(lambda: {"x": epoch(1), "y": number()})
        return {
            "stock_sentiment": {"sentiment_historical": {"data": scores}},
            "crypto_sentiment": {
                "data": records(lambda: {"timestamp": epoch(1000), "value": number()})
            },
            "kline": records(lambda: [epoch(1), 1, 2, 3, number(), 5]),
            "market_chart": {"prices": records(lambda: [epoch(1), number()])},
            "local_candle": records(
                lambda: {
                    "candle_date_time_utc": self.date_text(10),
                    "trade_price": number(),
                }
            ),
            "gold_daily": {"result": {"output": records(lambda: {"end_pr": number()})}},
            "local_ticker": records(lambda: {"trade_price": number()}),
            "foreign_ticker": {"Price": 1, "price": number()},
            "fx_table": (
                "<table class='tbl_exchange-x'></table>"
                f"<table class='a tbl_exchange'>{rates}</table>"
            ),
            "fx_spot": f"<tr><td>1</td><th>{SPOT_RATE_HEADING}</th>\n<td>{number()} 원</td></tr>",
            "gold_spot": (
                f'<p class="no_today_x">1</p><P class="no_today"><i id="n2">{number()}</i></p>'
            ),
            "rumours": {"price": 1},
        }

    def file_text(self, name: str) -> str:
        rng = self.rng
        header = ["date"] * self.chance(0.95) + _FILE_COLUMNS[name]
        extra_columns = _UNEXPECTED_COLUMNS + _LEGACY_COLUMNS + header
        header += rng.choices(extra_columns, k=rng.choice([0, 0, 1, 4]))
        rng.shuffle(header)
        lines = [header]
        for _ in range(rng.choice([0, 3, 8])):
            cells = [
                self.date_text(40) if column == "date" else self.cell()
                for column in header
            ]
            lines.append(
                rng.choice([cells] * 6 + [cells[:-1], [*cells, "9"], [" \t"], ["", ""]])
            )
        separator, newline = rng.choice([(",", "\n"), (" ,\t", "\r\n")])
        text = newline.join(separator.join(line) for line in lines)
        return rng.choice(
            [text, text + newline, text + newline, newline + text] * 4 + ["", newline]
        )

    def cell(self) -> str:
        edge_cases = [
            "",
            "n/a",
            "12.5 est",
            "7abc",
            "99999999999",
            "-0.004",
            "1e3x",
            '"quoted\\',
            "확인",
        ]
        return self.rng.choice(edge_cases) if self.chance(0.3) else str(self.price())

    def date_text(self, lookback_days: int) -> str:
        date = day(TODAY + 1 - self.rng.randrange(self.rng.choice([4, lookback_days])))
        valid = [f"{date}", f"{date}", f"{date} 09:30:00", f"{date}T23:59:59"]
        return self.rng.choice(
            valid * 4 + ["", "total", "2025-02-30", "2025-1-5", f"{date}T1"]
        )

    def records(self, factory) -> list:
        count = self.rng.choice([0, 1, 3, 8, 12])
        malformed = [None, 3, [], {}]
        return [
            factory() if self.chance(0.9) else self.rng.choice(malformed)
            for _ in range(count)
        ]

    def epoch(self, millis_per_unit: int):
        epoch = (
            epoch_millis(self.recent_day(), self.rng.choice([0, 0, 15, 23.999]))
            // millis_per_unit
        )
        return self.rng.choice(
            [epoch, str(epoch), float(epoch)] * 5 + [-1, 0, 1e18, None, "soon"]
        )

    def number(self):
        price = self.price()
        representations = [price, str(price), f" {price}\t"]
        return self.rng.choice(
            representations if self.chance(0.85) else _INVALID_NUMBERS
        )

    def value(self) -> float | None:
        return self.rng.choice(_MISSING_VALUES) if self.chance(0.12) else self.price()

    def price(self) -> float:
        edge_cases = [
            0.0,
            -3.5,
            2.675,
            0.00005,
            1.00005,
            24.9,
            25.0,
            44.5,
            45.5,
            75.9,
            76.0,
            1.6828e8,
        ]
        typical_price = round(self.rng.uniform(1, 100), self.rng.choice([0, 3, 5]))
        return self.rng.choice(edge_cases) if self.chance(0.25) else typical_price

    def recent_day(self) -> int:
        return TODAY + 1 - self.rng.randrange(10)

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
