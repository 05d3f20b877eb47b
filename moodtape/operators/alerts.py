"""Alerts for sentiment band changes, detected in write order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, when

from moodtape.functions.bands import band_label
from moodtape.operators.dedupe import keep_last
from moodtape.operators.skew import with_preceding_max

RAISED = "raised"
CORRECTED = "corrected"
RETRACTED = "retracted"

_SEGMENT_BITS = 17


def detect_band_changes(scores: DataFrame) -> DataFrame:
    """Return the writes that moved their series' current score into a different band.

    A write is current unless an earlier one had a later ``date``: correcting the latest day can
    raise an alert, but backfilling an older day cannot. The number of writes per day is unbounded,
    so each series is partitioned into ``obs_id`` ranges to limit skew.
    """
    with_previous = with_preceding_max(
        scores,
        key="series_id",
        order=["obs_id"],
        segment=shiftright("obs_id", _SEGMENT_BITS),
        value=struct("date", "obs_id", "value"),
        output="previous",
    )
    return (
        with_previous.filter("date >= previous.date")
        .select(
            "obs_id",
            "series_id",
            "date",
            col("value").alias("score"),
            band_label(col("previous.value")).alias("previous_label"),
            band_label(col("value")).alias("label"),
        )
        .filter("label != previous_label")
    )


def build_changelog(alerts: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """Diff ``alerts`` against ``published`` and return the changes, with their type in ``entry``."""
    if published is None:
        return alerts.withColumn("entry", lit(RAISED))
    new, old = col("new"), col("old")
    change_type = (
        when(old.isNull(), RAISED).when(new.isNull(), RETRACTED).otherwise(CORRECTED)
    )
    return (
        alerts.select("obs_id", struct(*alerts.columns).alias("new"))
        .join(
            published.select("obs_id", struct(*alerts.columns).alias("old")),
            "obs_id",
            "full",
        )
        .filter(~new.eqNullSafe(old))
        .select(coalesce(new, old).alias("alert"), change_type.alias("entry"))
        .select("alert.*", "entry")
    )


def get_active_alerts(changelog: DataFrame) -> DataFrame:
    """Return the latest version of each alert in the changelog, excluding retracted alerts."""
    latest_entries = keep_last(changelog, ["obs_id"], ["batch_no"])
    return latest_entries.filter(col("entry") != RETRACTED).drop("entry", "batch_no")
