"""Local-versus-global price premiums per board, from one positive price per series and day."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moodtape.functions.prices import GRAMS_PER_OUNCE, premium_percent
from moodtape.operators.align import Leg, align, stack

DECIMALS = 2


class Asset(NamedTuple):
    """An asset's local and foreign market slots, and the number of local units per foreign unit."""

    local: str
    foreign: str
    unit: float


ASSETS = {
    "coin": Asset("local_coin", "bitcoin", 1.0),
    "gold": Asset("local_gold", "gold", GRAMS_PER_OUNCE),
}
PREMIUM_SLOTS = ("local_coin", "bitcoin", "local_gold", "gold", "fx")


def coin_premiums(boards: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each board's unrounded coin ``premium`` for the days that have all three legs."""
    coin = ASSETS["coin"]
    legs = {slot: Leg(slot) for slot in (coin.local, coin.foreign, "fx")}
    premium = premium_percent(*(col(slot) for slot in legs), coin.unit)
    aligned = align(boards, prices, legs, how="inner")
    return aligned.select("board_id", "date", premium.alias("premium"))


def build_premium_legs(boards: DataFrame, prices: DataFrame) -> DataFrame:
    """Align the five slots needed for both assets' premiums into one row per board and day."""
    return align(boards, prices, {slot: Leg(slot) for slot in PREMIUM_SLOTS})


def compute_asset_premiums(
    legs: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the unrounded premium for each board, ``asset`` and day that has all three legs."""
    cols_by_asset = {
        name: {
            "local_price": col(asset.local),
            "foreign_price": col(asset.foreign),
            "fx_rate": col("fx"),
            "unit": lit(asset.unit),
        }
        for name, asset in ASSETS.items()
    }
    price_cols = ["local_price", "foreign_price", "fx_rate"]
    premium = premium_percent(*(col(name) for name in price_cols), col("unit"))
    return (
        stack(legs, ["board_id", "date", *extra_cols], "asset", cols_by_asset)
        .dropna(subset=price_cols)
        .select(
            "board_id",
            "asset",
            "date",
            *price_cols,
            *extra_cols,
            premium.alias("premium_percent"),
        )
    )
