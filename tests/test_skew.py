"""Skewed keys are split across partitions without changing the results."""

from __future__ import annotations

import datetime as dt
import random
from contextlib import nullcontext
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from moodtape.operators import skew
from moodtape.operators.ticks import join_price_as_of
from tests.compare import rows
from tests.landing import at
from tests.scale import as_if_large, settings

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_largest_partition_share(df) -> float:
    counts = [count for _, count in rows(df.groupBy(spark_partition_id()).count())]
    return max(counts) / sum(counts)


def make_skewed_df(spark, num_rows: int, column_name: str):
    return spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, 0, id % 200) AS key", f"id AS {column_name}"
    )


@pytest.mark.parametrize("split_rows", [False, True])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, split_rows):
    values = make_skewed_df(spark, 400, "value")
    boards = make_skewed_df(spark, 300, "board")
    expected = rows(values.join(boards, "key"))
    with as_if_large(spark), settings(spark, NO_COALESCE_CONF):
        salted = skew.fan_out_join(values, boards, ["key"], split_rows)
        assert rows(salted) == expected
        assert get_largest_partition_share(values.join(boards, "key")) > 0.9
        assert get_largest_partition_share(salted) < 0.2


def test_skewed_keys_beyond_broadcast_limit_are_still_joined(spark):
    values = make_skewed_df(spark, 200, "value")
    boards = make_skewed_df(spark, 1_000, "board")
    with as_if_large(spark), patch.object(skew, "MAX_BUSY_KEYS", 3):
        assert skew.find_skewed_keys(boards, ["key"], per_shard=2).count() == 3
        assert rows(skew.fan_out_join(values, boards, ["key"])) == rows(
            values.join(boards, "key")
        )


def test_running_max_over_skewed_key_is_exact_and_balanced(spark):
    sparse_value = when(F.hash("place") % 40 == 0, F.hash("place", "key"))
    values = make_skewed_df(spark, 5_000, "place").withColumn("value", sparse_value)
    expected, max_by_key = [], {}
    for key, position, value in rows(values):
        expected.append((key, position, value, max_by_key.get(key)))
        if value is not None:
            max_by_key[key] = max(value, max_by_key.get(key, value))

    with as_if_large(spark), settings(spark, NO_COALESCE_CONF):
        segment = shiftright("place", 5)
        result = skew.with_preceding_max(
            values, "key", ["place"], segment, col("value"), "so_far"
        )
        assert rows(result) == expected
        assert get_largest_partition_share(result.filter("so_far IS NOT NULL")) < 0.2


@pytest.mark.parametrize("is_large", [False, True])
def test_as_of_join_matches_brute_force_search(spark, is_large):
    rng = random.Random(1)

    def random_timestamp() -> dt.datetime:
        return at(1, rng.randrange(0, 200, 2)) + dt.timedelta(
            microseconds=rng.choice([0, 0, 1])
        )

    ticks = [
        (rng.choice([1, 1, 1, 2]), random_timestamp(), tick_id, rng.random())
        for tick_id in range(150)
    ]
    lookups = [
        (lookup_id, rng.choice([1, 1, 2, 3]), random_timestamp())
        for lookup_id in range(300)
    ]
    expected = []
    for lookup_id, series, as_of in lookups:
        cutoff = as_of - dt.timedelta(hours=4)
        candidates = [
            tick for tick in ticks if tick[0] == series and cutoff <= tick[1] <= as_of
        ]
        if candidates:
            expected.append((lookup_id, series, as_of, max(candidates)[3]))

    with as_if_large(spark) if is_large else nullcontext():
        result = join_price_as_of(
            spark.createDataFrame(
                lookups, "number int, series_id int, quoted_at timestamp"
            ),
            spark.createDataFrame(
                ticks, "series_id int, quoted_at timestamp, tick_id int, price double"
            ),
            max_age_hours=4,
        )
        assert rows(result) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, how):
    facts = spark.range(900).select(
        "id", greatest(col("id") - 600, lit(0)).alias("key")
    )
    lookup = spark.range(200).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    with as_if_large(spark):
        assert rows(skew.join_lookup(facts, lookup, ["key"], how)) == rows(
            facts.join(lookup, "key", how)
        )
