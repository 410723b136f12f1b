"""Test data quality checks and range repair."""

import logging
import math
from itertools import product

import pytest
from pyspark.sql import Observation

from claimdesk.operators import quality
from claimdesk.operators.frames import literal_frame
from tests.support.comparison import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize(
    ("check", "values", "observed", "status"),
    [
        (quality.non_empty, [None], 1, "passed"),
        (quality.non_empty, [], 0, "failed"),
        (lambda: quality.unique_key("x"), [1, 2, None], 0, "passed"),
        (lambda: quality.unique_key("x"), [], 0, "passed"),
        (lambda: quality.unique_key("x"), [1, None, None], 1, "failed"),
        (lambda: quality.unique_key("x"), [1, 1, 1], 2, "failed"),
        (lambda: quality.minimum("x", above=0), [1, None], 1, "passed"),
        (lambda: quality.minimum("x", above=0), [0, 5], 0, "failed"),
        (lambda: quality.minimum("x", above=0), [None], None, "failed"),
        (lambda: quality.maximum("x", below=5), [0, 5], 5, "failed"),
        (lambda: quality.not_null("x"), [1, None], 1, "failed"),
        (lambda: quality.row_count(2), [1, 1], 2, "passed"),
        (lambda: quality.row_count(2), [1], 1, "failed"),
    ],
)
def test_check_reports_observed_value_and_status(
    spark, check, values, observed, status
):
    df = literal_frame(spark, [(value,) for value in values], "x int")
    [result] = quality.log_report(quality.build_check_report(df, "t", [check()]))
    assert (result.observed, result.status) == (observed, status)


def test_composite_unique_key_distinguishes_null_positions(spark):
    df = literal_frame(spark, [(1, None), (None, 1), (None, None)], "a int, b int")
    assert quality.enforce(df, "t", [quality.unique_key("a", "b")]) == {"unique_key": 0}
    with pytest.raises(quality.QualityError, match="observed 3"):
        quality.enforce(df.union(df), "t", [quality.unique_key("a", "b")])


def test_failure_raises_value_error_with_table_and_check_names(spark, caplog):
    caplog.set_level(logging.INFO, "claimdesk")
    df = literal_frame(spark, [(0,), (0,)], "x int")
    with pytest.raises(
        ValueError,
        match="table halts: check min failed.*table halts: check unique_key failed",
    ):
        quality.enforce(
            df,
            "halts",
            [quality.minimum("x", 0), quality.non_empty(), quality.unique_key("x")],
        )
    assert "table halts: check non_empty passed (observed 2)" in caplog.text


def test_checks_can_be_evaluated_per_group(spark):
    df = literal_frame(spark, [("a", 1), ("a", 1), ("b", 1)], "g string, x int")
    report_df = quality.build_check_report(df, "t", [quality.unique_key("x")], by=["g"])
    assert to_sorted_rows(report_df) == [
        ("a", "t", "unique_key", 1, "failed"),
        ("b", "t", "unique_key", 0, "passed"),
    ]


def test_range_repair_increases_upper_bound_and_preserves_nulls(spark):
    def is_inverted(low, high):
        return None not in (low, high) and (
            low > high or (math.isnan(low) and not math.isnan(high))
        )

    pairs = list(product([None, -1.0, 2.0, math.inf, math.nan], repeat=2))
    df = literal_frame(spark, pairs, "low double, high double")
    repaired_df = quality.repair_range(df, "low", "high")
    expected = [(low, low if is_inverted(low, high) else high) for low, high in pairs]

    assert_same_rows(repaired_df, literal_frame(spark, expected, df.schema))
    assert_same_rows(quality.repair_range(repaired_df, "low", "high"), repaired_df)
    checks = [quality.ordered_range("low", "high")]
    assert quality.enforce(df, "t", checks) == {
        "range": sum(is_inverted(*pair) for pair in pairs)
    }
    assert quality.enforce(repaired_df, "t", checks) == {"range": 0}


def test_check_can_be_observed_during_write(spark, warehouse, caplog):
    observation = Observation()
    df = literal_frame(spark, [(2, 1), (1, 2), (None, 0)], "low int, high int")
    warehouse.table("t").write(
        quality.observe(df, observation, quality.ordered_range("low", "high"))
    )
    quality.log_observed(observation, "t")
    assert "table t: check range repaired (observed 1)" in caplog.text


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None, None],
        [0, 1, -1, 32_768, 32_769, -32_768, 2**62],
        [0, 0, 7, 7, 7, None],
    ],
)
def test_id_bitmap_checks_match_standard_checks(spark, ids):
    df = literal_frame(spark, [(value,) for value in ids], "x bigint").repartition(3)
    expected_df = quality.build_check_report(
        df, "t", [quality.non_empty(), quality.unique_key("x")]
    )
    assert_same_rows(
        quality.build_check_report(
            quality.id_buckets(df, "x"), "t", quality.id_checks()
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    "micros",
    [
        [],
        [None, None, 0, 0],
        [-60_000_000, -1, 0, 1, 1_000_001, 59_000_000, 60_000_000],
    ],
)
def test_timestamp_bucket_checks_match_standard_checks(spark, micros):
    df = literal_frame(spark, [(value,) for value in micros], "x bigint").selectExpr(
        "timestamp_micros(x) AS x"
    )
    expected_df = quality.build_check_report(
        df, "t", [quality.non_empty(), quality.unique_key("x")]
    )
    assert_same_rows(
        quality.build_check_report(
            quality.timestamp_buckets(df, "x"), "t", quality.id_checks()
        ),
        expected_df,
    )
