"""Property-based tests for the deduplication, source selection and alignment operators."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from moodtape.operators.align import Leg, align
from moodtape.operators.dedupe import select_preferred_source, keep_first, keep_last
from tests.compare import rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
small_ints = st.integers(0, 3)
values = st.none() | st.floats(1, 9)


@few_examples
@given(
    writes=st.lists(st.tuples(small_ints, small_ints, values), min_size=8),
    pieces=st.integers(1, 5),
)
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(
    spark, writes, pieces
):
    records = [
        (key, run_id, position, value)
        for position, (key, run_id, value) in enumerate(writes)
    ]
    df = spark.createDataFrame(records, "key int, run int, place int, value double")
    for deduplicate, sorted_records in (
        (keep_last, sorted(records)),
        (keep_first, sorted(records, reverse=True)),
    ):
        expected_by_key = {row[0]: row for row in sorted_records}
        deduplicated_df = deduplicate(df.repartition(pieces), ["key"], ["run", "place"])
        assert rows(deduplicated_df) == sorted(expected_by_key.values())


@few_examples
@given(offers=st.sets(st.tuples(small_ints, small_ints, small_ints), min_size=8))
def test_select_preferred_source_uses_one_source_per_series(spark, offers):
    df = spark.createDataFrame(list(offers), "series int, source int, day int")
    preferred_sources = {
        series_id: source for series_id, source, _ in sorted(offers, reverse=True)
    }
    expected = sorted(row for row in offers if row[1] == preferred_sources[row[0]])
    assert rows(select_preferred_source(df, ["series"], col("source"))) == expected


@few_examples
@given(
    days=st.dictionaries(st.tuples(small_ints, small_ints), values, min_size=6),
    slots=st.lists(
        st.tuples(st.none() | small_ints, small_ints), min_size=3, max_size=6
    ),
)
def test_align_returns_union_or_intersection_of_dates(spark, days, slots):
    boards_df = spark.createDataFrame(
        [(board_id, *series_ids) for board_id, series_ids in enumerate(slots)],
        "board_id int, a_id int, b_id int",
    )
    history_df = spark.createDataFrame(
        [(*key, value) for key, value in days.items()],
        "series_id int, date int, value double",
    )
    for join_type, should_include in (("outer", any), ("inner", all)):
        expected = [
            (board_id, date, *(days.get((series_id, date)) for series_id in series_ids))
            for board_id, series_ids in enumerate(slots)
            for date in range(4)
            if should_include((series_id, date) in days for series_id in series_ids)
        ]
        assert (
            rows(
                align(
                    boards_df, history_df, {"a": Leg("a"), "b": Leg("b")}, how=join_type
                )
            )
            == expected
        )
