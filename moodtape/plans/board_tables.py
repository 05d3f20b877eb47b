"""Definitions of the five per-board tables and the transformations that build their rows.

See :mod:`moodtape.plans.collection` for how those rows are written to the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from moodtape.functions.lookup import lookup
from moodtape.functions.prices import premium_percent
from moodtape.functions.rounding import round_exact, round_scaled
from moodtape.operators import fetches
from moodtape.operators.align import Leg, align, subscriptions
from moodtape.operators.premiums import ASSETS, DECIMALS, Asset
from moodtape.operators.runs import DAILY, FULL
from moodtape.operators.skew import repartition_by_day
from moodtape.plans.landed import LandedRuns

BOARD_DAY_KEY = ["board_id", "date"]
COINS = ("bitcoin", "ethereum", "solana", "ripple")

_RUN_DAY_KEY = ("run_id", "date")
_BAR_SLOTS = ("nasdaq", "sp500", "vix", "gold", "fx")
_PREMIUM_VALUE_SCHEMA = (
    "local_price double, foreign_price double, fx_rate double, premium_percent double"
)

# Map each feed to the premium leg it supplies: history for full runs, quotes for daily runs.
_COIN_HISTORY_FEEDS = {"local_candle": "local_price", "kline": "foreign_price"}
_COIN_QUOTE_FEEDS = {"local_ticker": "local_price", "foreign_ticker": "foreign_price"}
_GOLD_HISTORY_FEEDS = {"gold_daily": "local_price", "fx_table": "fx_rate"}
_GOLD_QUOTE_FEEDS = {"gold_spot": "local_price"}


@dataclass(frozen=True)
class BoardTable:
    """Definition of a per-board table.

    ``fetch`` decodes ``feeds`` and returns the value columns (``cells``) per ``board_id``,
    ``run_id`` and ``date``. A row requires data for at least one of the board's ``slots``, or for
    all of them if ``needs_all_slots`` is set. A daily run updates its run date and the preceding
    ``overlap_days``. With ``takes_snapshots``, it produces rows for its run date only, from spot
    quotes. ``file_name`` is the name the dashboard uses for the table.
    """

    name: str
    file_name: str
    cells: str
    feeds: tuple[str, ...]
    fetch: Callable[[LandedRuns], DataFrame]
    slots: tuple[str, ...]
    needs_all_slots: bool = False
    reads_bars: bool = True
    overlap_days: int = 0
    takes_snapshots: bool = False

    @property
    def schema(self) -> str:
        return f"board_id bigint, date date, {self.cells}"

    @property
    def cell_names(self) -> list[str]:
        return [column_ddl.split()[0] for column_ddl in self.cells.split(",")]

    @property
    def sources(self) -> list[str]:
        return ["market_bars"] * self.reads_bars + ["raw_payloads"] * bool(self.feeds)

    def inputs(self, landed: LandedRuns) -> DataFrame:
        """Return each ``series_id`` the table may use, with a ``count`` of its landed rows.

        A series may appear in several rows with partial counts. Response bodies are not read.
        """
        source_dfs = (
            [_with_counts(landed, "bar_counts", landed.bars)] if self.reads_bars else []
        )
        if self.feeds:
            responses = _with_counts(landed, "response_counts", landed.payloads, "feed")
            source_dfs.append(responses.filter(col("feed").isin(*self.feeds)))
        return reduce(
            DataFrame.union, (df.select("series_id", "count") for df in source_dfs)
        )

    def with_inputs(self, boards: DataFrame, landed: LandedRuns) -> DataFrame:
        """Filter ``boards`` to those with enough landed input to potentially produce a row."""
        inputs = self.inputs(landed).select("series_id")
        series_ids = inputs if landed.shared else inputs.distinct()
        matched_slots = subscriptions(boards, self.slots).join(
            series_ids, "series_id", "semi"
        )
        min_slots = len(self.slots) if self.needs_all_slots else 1
        eligible_boards = (
            matched_slots.groupBy("board_id").count().filter(col("count") >= min_slots)
        )
        return boards.join(eligible_boards, "board_id", "semi")


def get_required_feeds(tables: Iterable[BoardTable]) -> set[str]:
    """Return the feeds decoded by any of the given tables."""
    return {feed for table in tables for feed in table.feeds}


def build_coin_panel(boards: DataFrame, values: DataFrame) -> DataFrame:
    """Pivot crypto sentiment and the four coins into columns, after source selection."""
    legs = {"crypto_sentiment": Leg("crypto_sentiment", "crypto_sentiment")}
    legs |= {coin: Leg(coin, "coin") for coin in COINS}
    panel = align(boards, values, legs, _RUN_DAY_KEY)
    return panel.withColumn("crypto_sentiment", col("crypto_sentiment").cast("int"))


def _fetch_coins(landed: LandedRuns) -> DataFrame:
    daily_records = fetches.deduplicate_daily_records(landed.records(*COIN.feeds))
    selected_records = fetches.choose_coin_source(daily_records, landed.catalog)
    return build_coin_panel(
        landed.boards, repartition_by_day(landed.wanted_days(selected_records))
    )


def _fetch_stocks(landed: LandedRuns) -> DataFrame:
    closes = _to_candidates(
        fetches.get_daily_closes(_read_bars(landed, ["nasdaq", "sp500"]), landed.runs),
        "bars",
    )
    scores = repartition_by_day(
        _to_candidates(
            fetches.get_stock_sentiment_scores(landed.records(*STOCK.feeds)), "scores"
        )
    )
    legs = {
        "nasdaq": Leg("nasdaq", "bars"),
        "sp500": Leg("sp500", "bars"),
        "sentiment": Leg("sentiment", "scores"),
    }
    panel = align(
        landed.boards, landed.wanted_days(closes.union(scores)), legs, _RUN_DAY_KEY
    )
    return panel.withColumn("sentiment", col("sentiment").cast("int"))


def _fetch_volatility(landed: LandedRuns) -> DataFrame:
    closes = fetches.get_daily_closes(
        _read_bars(landed, ["vix"]), landed.runs, skip_missing=True
    )
    rounded_closes = landed.wanted_days(closes).withColumn(
        "value", round_scaled(col("value"), DECIMALS)
    )
    return align(
        landed.boards, rounded_closes, {"close_price": Leg("vix")}, _RUN_DAY_KEY
    )


def _fetch_coin_premium(landed: LandedRuns) -> DataFrame:
    closes = fetches.get_daily_closes(
        _read_bars(landed, ["fx"], FULL), _filter_runs_by_mode(landed, FULL)
    )
    candidate_dfs = [
        _decode_leg_candidates(landed, _COIN_HISTORY_FEEDS, _COIN_QUOTE_FEEDS),
        _to_candidates(closes, "fx_rate"),
    ]
    if DAILY in landed.modes:
        candidate_dfs.append(_get_current_fx_rates(landed))
    if landed.decoder and landed.run_ids(FULL):
        # The local exchange returns only recent candles, while the other legs span years.
        # Finding the first local date to filter on is cheap when records are already decoded.
        local_records = _get_dated_records(landed, {"local_candle"}, {"local_ticker"})
        candidate_dfs = [
            fetches.filter_from_first_fetched_date(
                reduce(DataFrame.union, candidate_dfs), local_records
            )
        ]
    rounded_columns = {
        name: when(_is_daily(), round_exact(col(name), DECIMALS)).otherwise(col(name))
        for name in ("foreign_price", "fx_rate")
    }
    return (
        _compute_premiums(landed, ASSETS["coin"], candidate_dfs)
        .withColumns(rounded_columns)
        .drop("run_mode")
    )


def _fetch_gold_premium(landed: LandedRuns) -> DataFrame:
    closes = fetches.get_daily_closes(
        _read_bars(landed, ["gold"], FULL), _filter_runs_by_mode(landed, FULL)
    )
    candidate_dfs = [
        _decode_leg_candidates(landed, _GOLD_HISTORY_FEEDS, _GOLD_QUOTE_FEEDS),
        _to_candidates(closes, "foreign_price"),
    ]
    if DAILY in landed.modes:
        futures_closes = fetches.get_latest_closes(
            _read_bars(landed, ["gold"], DAILY), _filter_runs_by_mode(landed, DAILY)
        )
        candidate_dfs += [
            _to_candidates(_with_run_date(futures_closes, landed), "foreign_price"),
            _get_current_fx_rates(landed),
        ]
    return _compute_premiums(landed, ASSETS["gold"], candidate_dfs).drop("run_mode")


def _compute_premiums(
    landed: LandedRuns, asset: Asset, candidate_dfs: list[DataFrame]
) -> DataFrame:
    """Compute the premium for each run and date that has all three legs, without forward filling.

    Full runs retain rows with a null premium. Daily runs drop them, so that an invalid snapshot
    doesn't overwrite a valid one.
    """
    slots = {
        "local_price": asset.local,
        "foreign_price": asset.foreign,
        "fx_rate": "fx",
    }
    legs = {name: Leg(slot, name) for name, slot in slots.items()}
    premium = col("premium_percent")
    rounded_premium = when(_is_daily(), round_exact(premium, DECIMALS)).otherwise(
        round_scaled(premium, DECIMALS)
    )
    values = landed.wanted_days(reduce(DataFrame.union, candidate_dfs))
    return (
        align(landed.boards, values, legs, _RUN_DAY_KEY, how="inner")
        .join(landed.runs, "run_id")
        .withColumn("premium_percent", premium_percent(*map(col, legs), asset.unit))
        .filter(~_is_daily() | premium.isNotNull())
        .withColumn("premium_percent", rounded_premium)
        .drop("run_day")
    )


def _decode_leg_candidates(
    landed: LandedRuns, history_feeds: Mapping[str, str], quote_feeds: Mapping[str, str]
) -> DataFrame:
    """Return one candidate value per fetch and date, tagged with the leg its feed supplies."""
    daily_records = fetches.deduplicate_daily_records(
        _get_dated_records(landed, history_feeds, quote_feeds)
    )
    return _to_candidates(
        daily_records, lookup(col("feed"), {**history_feeds, **quote_feeds})
    )


def _get_dated_records(
    landed: LandedRuns, history_feeds: Collection[str], quote_feeds: Collection[str]
) -> DataFrame:
    """Return history records from full runs and quotes from daily runs. Quotes use the run date."""
    is_quote = col("feed").isin(*quote_feeds)
    return (
        landed.records(*history_feeds, *(quote_feeds if DAILY in landed.modes else ()))
        .join(landed.runs, "run_id")
        .filter(is_quote == _is_daily())
        .withColumn("date", when(is_quote, col("run_day")).otherwise(col("date")))
    )


def _get_current_fx_rates(landed: LandedRuns) -> DataFrame:
    bars = _read_bars(landed, ["fx"], DAILY)
    rates = fetches.current_rates(
        landed.records("fx_spot"), bars, _filter_runs_by_mode(landed, DAILY)
    )
    return landed.reused(
        "current_rates", _to_candidates(_with_run_date(rates, landed), "fx_rate")
    )


def _read_bars(
    landed: LandedRuns, slots: Sequence[str], mode: str | None = None
) -> DataFrame:
    """Return a superset of the bars for the series in ``slots``, for all runs or one run mode.

    When tables share scans, the bars are scanned once and partitioned by slot and run mode.
    """
    if not landed.shared:
        return landed.bars if landed.kept_bars is None else landed.kept_bars
    subscribed_series = (
        subscriptions(landed.boards, _BAR_SLOTS).select("series_id", "leg").distinct()
    )
    bars = landed.bars.join(landed.runs.drop("run_day"), "run_id").join(
        subscribed_series, "series_id"
    )
    partitioned_bars = landed.reused("bars", bars, "leg", "run_mode")
    slot_bars = partitioned_bars.filter(
        col("leg").isin([_BAR_SLOTS.index(slot) for slot in slots])
    )
    return slot_bars.filter(col("run_mode") == mode) if mode else slot_bars


def _with_counts(
    landed: LandedRuns, name: str, df: DataFrame, *group_keys: str
) -> DataFrame:
    """Add a ``count`` column, pre-aggregated by series and ``group_keys`` when scans are shared."""
    if not landed.shared:
        return df.withColumn("count", lit(1))
    return landed.reused(name, df.groupBy("series_id", *group_keys).count())


def _with_run_date(quotes: DataFrame, landed: LandedRuns) -> DataFrame:
    return quotes.join(_filter_runs_by_mode(landed, DAILY), "run_id").withColumnRenamed(
        "run_day", "date"
    )


def _to_candidates(df: DataFrame, source: Column | str) -> DataFrame:
    return df.select(*fetches.FETCH_KEY, "date", "value", lit(source).alias("source"))


def _filter_runs_by_mode(landed: LandedRuns, mode: str) -> DataFrame:
    return landed.runs.filter(col("run_mode") == mode)


def _is_daily() -> Column:
    return col("run_mode") == DAILY


STOCK = BoardTable(
    name="stock",
    file_name="stock.csv",
    cells="nasdaq double, sp500 double, sentiment int",
    feeds=("stock_sentiment",),
    fetch=_fetch_stocks,
    slots=("nasdaq", "sp500", "sentiment"),
)
COIN = BoardTable(
    name="coin",
    file_name="coin.csv",
    cells="crypto_sentiment int, " + ", ".join(f"{coin} double" for coin in COINS),
    feeds=("crypto_sentiment", *fetches.COIN_FEEDS),
    fetch=_fetch_coins,
    slots=("crypto_sentiment", *COINS),
    reads_bars=False,
)
VOLATILITY = BoardTable(
    name="volatility",
    file_name="vix_index.csv",
    cells="close_price double",
    feeds=(),
    fetch=_fetch_volatility,
    slots=("vix",),
    overlap_days=7,
)
COIN_PREMIUM = BoardTable(
    name="coin_premium",
    file_name="coin_premium.csv",
    cells=_PREMIUM_VALUE_SCHEMA,
    feeds=(*_COIN_HISTORY_FEEDS, *_COIN_QUOTE_FEEDS, "fx_spot"),
    fetch=_fetch_coin_premium,
    slots=("local_coin", "bitcoin", "fx"),
    needs_all_slots=True,
    takes_snapshots=True,
)
GOLD_PREMIUM = BoardTable(
    name="gold_premium",
    file_name="gold.csv",
    cells=_PREMIUM_VALUE_SCHEMA,
    feeds=(*_GOLD_HISTORY_FEEDS, *_GOLD_QUOTE_FEEDS, "fx_spot"),
    fetch=_fetch_gold_premium,
    slots=("local_gold", "gold", "fx"),
    needs_all_slots=True,
    takes_snapshots=True,
)
BOARD_TABLES = (STOCK, COIN, VOLATILITY, COIN_PREMIUM, GOLD_PREMIUM)
