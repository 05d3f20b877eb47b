"""Collection job inputs: the landed data for a range of runs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.execution import Materializer, SharedTables
from moodtape.operators import fetches
from moodtape.operators.align import subscriptions
from moodtape.operators.runs import DAILY, FULL, is_recent, get_run_days
from moodtape.sizing import is_small
from moodtape.sources.feeds import FEEDS, Feed
from moodtape.sources.responses import valid_records
from moodtape.sources.tables import read_table


@dataclass(frozen=True)
class LandedRuns:
    """Landed data for runs with a mode in ``modes`` and ``after < run_id <= through``.

    Tables are loaded lazily, so a broken source only affects its own consumers. All copies of an
    instance share the loaded tables, so they see the same snapshot while new files land.
    """

    spark: SparkSession
    data_dir: str
    modes: tuple[str, ...] = (FULL, DAILY)
    after: int | None = None
    through: int | None = None
    layouts: Mapping[str, Feed] = field(default_factory=FEEDS.copy)
    decoder: PayloadDecoder | None = None
    recent_days: int | None = None
    only_boards: DataFrame | None = None
    only_series: DataFrame | None = None
    opened: dict[str, Any] = field(default_factory=dict)
    listing: threading.Lock = field(default_factory=threading.Lock)
    shared: SharedTables | None = None
    kept_bars: DataFrame | None = None

    @cached_property
    def boards(self) -> DataFrame:
        return self._table("boards") if self.only_boards is None else self.only_boards

    @cached_property
    def catalog(self) -> DataFrame:
        return self._table("series_catalog")

    @cached_property
    def runs(self) -> DataFrame:
        runs = self._in_range(self._table("collection_runs"))
        return get_run_days(runs.filter(col("run_mode").isin(*self.modes)))

    @cached_property
    def bars(self) -> DataFrame:
        return self._of_series(self._in_range(self._table("market_bars")))

    @cached_property
    def payloads(self) -> DataFrame:
        payloads = self._in_range(self._table("raw_payloads"))
        return self._of_series(payloads.join(self.runs, "run_id", "semi"))

    def records(self, *feeds: str) -> DataFrame:
        """Return the valid records for the given feeds in these runs."""
        if self.decoder:
            return self.decoder.records(self, feeds)
        return valid_records(self.payloads, feeds, self.layouts)

    def reused(self, name: str, df: DataFrame, *parts: str) -> DataFrame:
        """Return ``df``, materialized once per name and run selection if ``shared`` is set."""
        if not self.shared:
            return df
        return self.shared.get((name, self.modes, self.after, self.through), df, *parts)

    def run_ids(self, *modes: str) -> list[int]:
        """Return sorted run ids, optionally filtered by mode. The schedule bounds their count."""

        def collect_runs() -> list:
            return sorted(
                self._table("collection_runs").select("run_id", "run_mode").collect()
            )

        with self.listing:
            runs = self._once("runs", collect_runs)
        return [
            run.run_id
            for run in runs
            if run.run_mode in self.modes and run.run_mode in (modes or self.modes)
            if self.after is None or run.run_id > self.after
            if self.through is None or run.run_id <= self.through
        ]

    def last_run_id(self, *modes: str) -> int | None:
        """Return the highest id in ``run_ids``, or None if there are no runs."""
        return max(self.run_ids(*modes), default=None)

    def is_small(self, name: str) -> bool:
        """Return whether a full scan of a landed table is cheaper than selecting a subset."""
        return is_small(self._table(name))

    def of_boards(self, boards: DataFrame, slots: Sequence[str]) -> LandedRuns:
        """Return a copy restricted to ``boards``. Responses for other series are not decoded."""
        series = subscriptions(boards, slots).select("series_id")
        return replace(
            self, only_boards=boards, only_series=series, decoder=None, shared=None
        )

    def scanned_once(
        self, feeds: Collection[str], materializer: Materializer
    ) -> LandedRuns:
        """Return a copy for multiple consumers, with bars materialized and feeds decoded once."""
        return replace(
            self,
            kept_bars=materializer(self.bars),
            decoder=PayloadDecoder(feeds, materializer),
        )

    def wanted_days(self, df: DataFrame) -> DataFrame:
        """Drop daily-run rows older than the ``recent_days`` lookback window, if one is set."""
        if self.recent_days is None or DAILY not in self.modes:
            return df
        is_full_or_recent = (col("run_mode") == FULL) | is_recent(self.recent_days)
        return df.join(self.runs, "run_id").filter(is_full_or_recent).select(df.columns)

    def _table(self, name: str) -> DataFrame:
        return self._once(name, lambda: read_table(self.spark, self.data_dir, name))

    def _once(self, name: str, load: Callable[[], Any]) -> Any:
        return (
            self.opened[name]
            if name in self.opened
            else self.opened.setdefault(name, load())
        )

    def _of_series(self, df: DataFrame) -> DataFrame:
        if self.only_series is None:
            return df
        return df.join(self.only_series, "series_id", "semi")

    def _in_range(self, df: DataFrame) -> DataFrame:
        """Filter by ``run_id``. Literal bounds are pushed down, so daily jobs skip older files."""
        if self.after is not None:
            df = df.filter(col("run_id") > self.after)
        if self.through is not None:
            df = df.filter(col("run_id") <= self.through)
        return df


class PayloadDecoder:
    """Decodes the feeds' payloads once per set of runs and caches them with ``materializer``.

    Fallback coin prices are decoded only for fetches where the primary source returned no data.
    """

    def __init__(self, feeds: Collection[str], materializer: Materializer):
        self._feeds = sorted(set(feeds) - {fetches.FALLBACK_COIN_FEED})
        self._keep = materializer
        self._decoded: dict[tuple[int, ...], DataFrame] = {}
        self._lock = threading.Lock()

    def records(self, landed: LandedRuns, feeds: Collection[str]) -> DataFrame:
        """Return the valid records for the given feeds."""
        run_ids = tuple(landed.run_ids())
        with self._lock:
            if run_ids not in self._decoded:
                # Sort by feed so each consumer can skip the data pages of other feeds.
                records = valid_records(landed.payloads, self._feeds, landed.layouts)
                self._decoded[run_ids] = self._keep(
                    records.sortWithinPartitions("feed")
                )
        records = self._decoded[run_ids].filter(col("feed").isin(*feeds))
        if fetches.FALLBACK_COIN_FEED not in feeds:
            return records
        fallback_payloads = fetches.filter_payloads_without_primary(
            landed.payloads, self._decoded[run_ids], landed.catalog
        )
        return records.union(
            valid_records(
                fallback_payloads, [fetches.FALLBACK_COIN_FEED], landed.layouts
            )
        )
