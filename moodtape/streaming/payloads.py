"""Streaming jobs over provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from moodtape.execution import cached
from moodtape.operators import fetches
from moodtape.operators.align import affected_days, subscriptions
from moodtape.operators.dedupe import keep_last
from moodtape.operators.runs import DAILY
from moodtape.plans.board_tables import BOARD_DAY_KEY, COIN, build_coin_panel
from moodtape.plans.landed import LandedRuns
from moodtape.session import resolve_store_dir
from moodtape.sinks.table import MergeRule, MergeOnReadTable
from moodtape.sizing import filter_by_keys, repartition_small_scan
from moodtape.sources import responses
from moodtape.sources.tables import stream_table
from moodtape.streaming.runner import AVAILABLE_NOW, TriggerConfig, run, run_batches

_BEST_CANDIDATE_RULE = MergeRule(
    [*fetches.FETCH_KEY, "feed"], ["is_of_day", *fetches.PRECEDENCE_COLUMNS]
)
_LATEST_ROW_RULE = MergeRule(BOARD_DAY_KEY, ["batch_no"], unless="is_withdrawn")
_PANEL_SCHEMA = f"{COIN.schema}, batch_no bigint, is_withdrawn boolean"
_CANDIDATE_SCHEMA = (
    "feed string, series_id bigint, run_id bigint, date date, value double, is_of_day boolean, "
    "response_rank bigint, time double, record_rank int"
)


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Decode responses from all feeds as they arrive and return the valid records.

    Valid and rejected records go to two partitions of one file sink, ``table=records`` and
    ``table=quarantine``, so each body is decoded once and both outputs are committed atomically.
    """
    root = f"{resolve_store_dir(spark, store_dir)}/decoded_payloads"
    target_table = when(col("reason").isNull(), "records").otherwise("quarantine")
    payloads = stream_table(spark, data_dir, "raw_payloads", pace.files_per_batch)
    validated = responses.validate_records(payloads).withColumn("table", target_table)
    writer = (
        validated.writeStream.format("parquet")
        .partitionBy("table")
        .option("path", f"{root}/data")
    )
    run(writer, f"{root}/checkpoint", pace)

    decoded = spark.read.schema(validated.schema).parquet(f"{root}/data")
    return decoded.filter("table = 'records'").drop("table", "reason")


def stream_coin_panel(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the coin panel, one row per board and daily run date, as responses arrive.

    One candidate row is stored per feed, series and run, even if the feed has no record for the run
    date. This lets a primary response override the fallback regardless of arrival order. Each batch
    recomputes only the boards and days affected by its candidates.
    """
    root = resolve_store_dir(spark, store_dir)
    candidates_table = MergeOnReadTable(
        spark,
        f"{root}/live_coin_offers",
        _CANDIDATE_SCHEMA,
        _BEST_CANDIDATE_RULE,
        "day",
    )
    panel_table = MergeOnReadTable(
        spark, f"{root}/live_coin", _PANEL_SCHEMA, _LATEST_ROW_RULE, "day"
    )

    def process_batch(payloads: DataFrame, batch_id: int) -> None:
        landed = LandedRuns(spark, data_dir, (DAILY,))
        payloads = repartition_small_scan(payloads, "payload_id").join(
            landed.runs, "run_id", "semi"
        )
        candidates = (
            fetches.with_precedence(responses.valid_records(payloads, COIN.feeds))
            .join(landed.runs, "run_id")
            .withColumn("is_of_day", col("date") == col("run_day"))
            .withColumn("date", col("run_day"))
        )
        with (
            cached(
                _BEST_CANDIDATE_RULE(candidates.select(candidates_table.schema.names))
            ) as best_candidates,
            cached(
                affected_days(landed.boards, COIN.slots, best_candidates)
            ) as affected,
        ):
            if not candidates_table.has_applied(batch_id):
                candidates_table.append(best_candidates, batch_id)
            stored_candidates = candidates_table.read(
                candidates_table.periods_of(affected)
            )
            boards = landed.boards.join(affected, "board_id", "semi")
            subscribed = filter_by_keys(
                stored_candidates, subscriptions(boards, COIN.slots), "series_id"
            )
            selected = fetches.choose_coin_source(subscribed, landed.catalog)
            updates = build_coin_panel(
                boards, fetches.round_coin_prices(selected.filter("is_of_day"))
            )
            updates = affected.join(
                keep_last(updates, BOARD_DAY_KEY, ["run_id"]), BOARD_DAY_KEY, "left"
            )
            metadata_cols = {
                "batch_no": lit(batch_id),
                "is_withdrawn": col("run_id").isNull(),
            }
            panel_table.append(updates.withColumns(metadata_cols), batch_id)

    stream = stream_table(spark, data_dir, "raw_payloads", pace.files_per_batch)
    run_batches(
        stream.filter(col("feed").isin(*COIN.feeds)), process_batch, panel_table, pace
    )
    return panel_table.read().drop("batch_no", "is_withdrawn")
