"""Dashboard cards, charts and tooltip labels, built from each board's published CSV files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from moodtape.functions import dates
from moodtape.functions.bands import band_color, band_label
from moodtape.functions.evaluation import pushdown_barrier
from moodtape.functions.formatting import format_display_number
from moodtape.functions.lookup import lookup
from moodtape.functions.numbers import leading_integer, leading_number
from moodtape.operators.dedupe import keep_last
from moodtape.operators.runs import get_latest_run_start
from moodtape.sources import csv_text
from moodtape.sources.csv_text import SITE_FOLDER
from moodtape.sources.tables import read_table


class TooltipStyle(NamedTuple):
    """The number format for a series' tooltip values."""

    decimals: int = 2
    prefix: str = ""
    suffix: str = ""


class ChartSeries(NamedTuple):
    """The source file and column of a chart series."""

    file_name: str
    header: str
    style: TooltipStyle = TooltipStyle()


Chart = Mapping[str, ChartSeries]

# Series definitions for the three charts, including tooltip precision and unit symbols.
STOCK_CHART = {
    "sentiment": ChartSeries("stock.csv", "sentiment", TooltipStyle(decimals=0)),
    "sp500": ChartSeries("stock.csv", "sp500"),
    "nasdaq": ChartSeries("stock.csv", "nasdaq"),
    "vix": ChartSeries("vix_index.csv", "close_price"),
}
COIN_CHART = {
    "crypto_sentiment": ChartSeries(
        "coin.csv", "crypto_sentiment", TooltipStyle(decimals=0)
    ),
    "bitcoin": ChartSeries("coin.csv", "bitcoin", TooltipStyle(prefix="$")),
    "ethereum": ChartSeries("coin.csv", "ethereum", TooltipStyle(prefix="$")),
    "solana": ChartSeries("coin.csv", "solana", TooltipStyle(prefix="$")),
    "ripple": ChartSeries("coin.csv", "ripple", TooltipStyle(decimals=4, prefix="$")),
}
PREMIUM_CHART = {
    "coin_premium": ChartSeries(
        "coin_premium.csv", "premium_percent", TooltipStyle(suffix="%")
    ),
    "gold_premium": ChartSeries(
        "gold.csv", "premium_percent", TooltipStyle(suffix="%")
    ),
}
ALL_CHARTS = STOCK_CHART | COIN_CHART | PREMIUM_CHART
CARDS = {"stock": STOCK_CHART["sentiment"], "crypto": COIN_CHART["crypto_sentiment"]}

# Selectable chart periods in days, in addition to the all-time period.
PERIOD_DAYS = {"30": 30, "90": 90, "180": 180, "365": 365}
DEFAULT_PERIOD_DAYS = 90
ALL_TIME_PERIOD = "all"


def get_file_load_states(
    boards: DataFrame, files: DataFrame, charts: Chart = ALL_CHARTS
) -> DataFrame:
    """Return the load ``state`` and ``row_count`` for each board and dashboard file."""
    key_cols = ["board_id", "file_name"]
    published_files = _filter_published_files(files, charts)
    line_counts = (
        csv_text.read_columns(published_files, {}, typed_dates=False)
        .select(*key_cols, "line_no")
        .unionByName(published_files.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(count("line_no").alias("lines"))
    )
    num_lines = col("lines")
    state = (
        when(num_lines.isNull(), "missing")
        .when(num_lines == 0, "empty")
        .otherwise("loaded")
    )
    return (
        boards.select(
            "board_id", explode(lit(_get_file_names(charts))).alias("file_name")
        )
        .join(line_counts, key_cols, "left")
        .select(
            *key_cols,
            state.alias("state"),
            coalesce(num_lines, lit(0)).alias("row_count"),
        )
    )


def build_cards(
    boards: DataFrame, files: DataFrame, korean: bool = False, markets: Chart = CARDS
) -> DataFrame:
    """Build a card per board and market from the last line whose score starts with an integer."""
    key_cols = ["board_id", "market"]
    order_cols = ["file_id", "line_no"]
    file_name = col("file_name")
    score = col("score")
    header = lookup(
        file_name, {card.file_name: card.header for card in markets.values()}
    )
    market = lookup(file_name, {card.file_name: name for name, card in markets.items()})
    published_files = _filter_published_files(files, markets).withColumn(
        "market", market
    )
    scores = (
        csv_text.read_columns(published_files, {"cell": header}, typed_dates=False)
        .select(
            *key_cols,
            *order_cols,
            "date_text",
            pushdown_barrier(score=leading_integer(col("cell"))),
        )
        .filter(score.isNotNull())
    )
    label = coalesce(
        band_label(score, korean), lit("데이터 없음" if korean else "No data")
    )
    return (
        boards.select("board_id", explode(lit(list(markets))).alias("market"))
        .join(keep_last(scores, key_cols, order_cols), key_cols, "left")
        .select(
            *key_cols,
            score,
            "date_text",
            label.alias("label"),
            band_color(score).alias("color"),
        )
    )


def build_chart_points(
    boards: DataFrame, files: DataFrame, chart: Chart, now: Column
) -> DataFrame:
    """Return ``date`` and ``value`` per line for each board's visible series and chart period.

    A cell is valid if it starts with a number. Hidden series are excluded before lines are parsed.
    """

    def build_entry_if_visible(name: str, series: ChartSeries) -> Column:
        is_hidden = array_contains("hidden_series", name).eqNullSafe(True)
        entry = struct(lit(series.header), lit(name))
        return when((col("file_name") == series.file_name) & ~is_hidden, entry)

    visible_series = map_from_entries(
        array_compact(array(*map(build_entry_if_visible, chart, chart.values())))
    )
    period = col("chart_period")
    days = col("days")
    period_days = when(
        ~period.eqNullSafe(ALL_TIME_PERIOD),
        lookup(period, PERIOD_DAYS, DEFAULT_PERIOD_DAYS),
    )
    chart_files = (
        _filter_published_files(files, chart)
        .join(boards, "board_id")
        .select(
            "board_id",
            "file_text",
            period_days.alias("days"),
            visible_series.alias("shown"),
        )
    )
    return (
        csv_text.read_cells(chart_files, map_keys("shown"))
        .filter(days.isNull() | dates.in_trailing_days(col("date"), now, days))
        .select(
            "board_id",
            try_element_at("shown", col("column_name")).alias("series"),
            "line_no",
            "date",
            pushdown_barrier(value=leading_number(col("cell"))),
        )
        .filter("value IS NOT NULL")
    )


def dashboard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each board's five dashboard files as missing, empty or loaded, with row counts."""
    return get_file_load_states(*_read_boards_and_files(spark, data_dir))


def sentiment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's stock and crypto cards: the latest score, its date, band and colour."""
    return build_cards(*_read_boards_and_files(spark, data_dir))


def stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's stock chart points: sentiment, two indexes and volatility."""
    return _build_chart_feed(spark, data_dir, STOCK_CHART)


def coin_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's crypto chart points: sentiment and four coins."""
    return _build_chart_feed(spark, data_dir, COIN_CHART)


def premium_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's premium chart points: the coin and gold premiums as stored."""
    return _build_chart_feed(spark, data_dir, PREMIUM_CHART)


def tooltip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every point of the three charts as a tooltip label, such as ``$1,234.50``."""
    series_by_style = defaultdict(list)
    for name, series in ALL_CHARTS.items():
        series_by_style[series.style].append(name)
    labels = [
        when(col("series").isin(names), format_display_number(col("value"), *style))
        for style, names in series_by_style.items()
    ]
    return _get_current_points(spark, data_dir, ALL_CHARTS).select(
        "board_id",
        "series",
        "line_no",
        dates.format_date(col("date")).alias("date_text"),
        coalesce(*labels).alias("label"),
    )


def _build_chart_feed(spark: SparkSession, data_dir: str, chart: Chart) -> DataFrame:
    epoch_ms = dates.midnight_epoch_ms(col("date")).alias("epoch_ms")
    points = _get_current_points(spark, data_dir, chart)
    return points.select("board_id", "series", "line_no", epoch_ms, "value")


def _get_current_points(spark: SparkSession, data_dir: str, chart: Chart) -> DataFrame:
    now = get_latest_run_start(read_table(spark, data_dir, "collection_runs"))
    return build_chart_points(*_read_boards_and_files(spark, data_dir), chart, now)


def _read_boards_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "boards"), read_table(
        spark, data_dir, "csv_files"
    )


def _get_file_names(chart: Chart) -> list[str]:
    return sorted({series.file_name for series in chart.values()})


def _filter_published_files(files: DataFrame, chart: Chart) -> DataFrame:
    return csv_text.filter_files_by_name(files, SITE_FOLDER, _get_file_names(chart))
