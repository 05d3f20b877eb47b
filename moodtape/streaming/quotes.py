"""Streaming jobs over spot quotes. Quotes that arrive more than seven days late are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_seconds

from moodtape.execution import cached
from moodtape.functions.rounding import round_exact
from moodtape.operators import premiums, ticks
from moodtape.operators.align import affected_days, subscriptions
from moodtape.operators.history import DAY_KEY
from moodtape.session import resolve_store_dir
from moodtape.sinks.table import MergeRule, MergeOnReadTable, StoredTable
from moodtape.sizing import prune_unused_keys, filter_by_keys
from moodtape.sources.tables import read_table, stream_table
from moodtape.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches

_QUOTE_SCHEMA = (
    "series_id bigint, date date, quoted_at timestamp, tick_id bigint, price double"
)
_LATEST_QUOTE_RULE = MergeRule(DAY_KEY, ticks.TICK_ORDER)
_LATEST_PREMIUM_RULE = MergeRule(["board_id", "asset", "date"], ["batch_no"])
_PREMIUM_SCHEMA = (
    "board_id bigint, asset string, date date, batch_no bigint, "
    "local_price double, foreign_price double, fx_rate double, premium_percent double"
)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily close (the day's last quote) and tick count for each series.

    Duplicates of a tick share the same ``received_at``, so processed tick IDs are partitioned by
    the hour received. Each batch deduplicates against only its own hourly partitions, however late
    its quotes are.
    """
    root = resolve_store_dir(spark, store_dir)
    closes_table = MergeOnReadTable(
        spark,
        f"{root}/daily_closes",
        f"{_QUOTE_SCHEMA}, tick_count bigint",
        _LATEST_QUOTE_RULE._replace(summed=["tick_count"]),
        "day",
    )
    dedup_table = StoredTable(
        spark,
        f"{root}/counted_ticks",
        "tick_id bigint, hour bigint",
        ["tick_id"],
        col("hour"),
    )

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        new_quotes = quotes.distinct()
        if not dedup_table.is_empty:
            seen_ids = prune_unused_keys(
                dedup_table.read(dedup_table.periods_of(quotes)), quotes, "tick_id"
            )
            new_quotes = new_quotes.join(seen_ids, "tick_id", "anti")
        with cached(new_quotes):
            # Commit the tick IDs last so that a retried batch identifies the same quotes as new.
            if not closes_table.has_applied(batch_id):
                closes_table.append(
                    new_quotes.withColumn("tick_count", lit(1)), batch_id
                )
            dedup_table.append(new_quotes, batch_id)

    run_batches(
        _stream_on_time_quotes(spark, data_dir, pace), process_batch, dedup_table, pace
    )
    return closes_table.read().select(
        *DAY_KEY,
        col("price").alias("close_price"),
        col("quoted_at").alias("closed_at"),
        "tick_count",
    )


def stream_daily_premium(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each board's daily coin and gold premiums using the latest quote for each leg.

    Each batch recomputes only the boards and days affected by its quotes.
    """
    root = resolve_store_dir(spark, store_dir)
    quotes_table = MergeOnReadTable(
        spark, f"{root}/last_quotes", _QUOTE_SCHEMA, _LATEST_QUOTE_RULE, "day"
    )
    premiums_table = MergeOnReadTable(
        spark, f"{root}/live_premiums", _PREMIUM_SCHEMA, _LATEST_PREMIUM_RULE, "day"
    )

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        if not quotes_table.has_applied(batch_id):
            quotes_table.append(quotes, batch_id)
        boards = read_table(spark, data_dir, "boards")
        slots = premiums.PREMIUM_SLOTS
        with cached(affected_days(boards, slots, quotes)) as affected:
            latest_quotes = quotes_table.read(quotes_table.periods_of(affected))
            boards = boards.join(affected, "board_id", "semi")
            prices = filter_by_keys(
                latest_quotes, subscriptions(boards, slots), "series_id"
            )
            legs = premiums.build_premium_legs(
                boards, prices.withColumnRenamed("price", "value")
            )
            updates = premiums.compute_asset_premiums(
                legs.join(affected, affected.columns, "semi")
            )
            rounded_premium = round_exact(col("premium_percent"), premiums.DECIMALS)
            output_cols = {
                "premium_percent": rounded_premium,
                "batch_no": lit(batch_id),
            }
            premiums_table.append(updates.withColumns(output_cols), batch_id)

    run_batches(
        _stream_on_time_quotes(spark, data_dir, pace),
        process_batch,
        premiums_table,
        pace,
    )
    return premiums_table.read().drop("batch_no")


def _stream_on_time_quotes(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    stream = stream_table(spark, data_dir, "ticks", pace.files_per_batch)
    received_hour = floor(unix_seconds("received_at") / 3600).alias("hour")
    return ticks.filter_valid_ticks(stream.filter(ticks.is_on_time()), received_hour)
