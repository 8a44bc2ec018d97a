"""Tests for the column expressions, compared with plain Python results."""

import hashlib
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, lit

from draftlens.functions import clock, ids, patches, rates
from draftlens.functions.rounding import floor_div, round_exact
from tests.builders import frame


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", zip(values))
        .select(expression(col("x")))
        .collect()
    ]


@pytest.mark.parametrize("places", [2, 3])
def test_round_exact_uses_exact_binary_value(spark, places):
    ratios = [
        wins / games
        for games in (*range(1, 161), 400, 2_000, 8_000)
        for wins in range(games + 1)
    ]
    values = [*ratios, -1 / 16, -3 / 80, 2.675, 1234.5675, 1e15 + 0.5]
    assert evaluate(spark, "double", values, lambda x: round_exact(x, places)) == [
        round(x, places) for x in values
    ]


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    assert evaluate(spark, "bigint", values, lambda x: floor_div(x, 1000)) == [
        x // 1000 for x in values
    ]


def test_patch_of_truncates_version_at_second_dot(spark):
    expected = {
        "21.10.3.4": "21.10",
        "22": "22",
        "22.beta.4": "22.beta",
        "": "",
        None: "0.0",
    }
    assert evaluate(spark, "string", expected, patches.patch_of) == list(
        expected.values()
    )


def test_release_order_sorts_patches_numerically(spark):
    sort_keys = evaluate(
        spark, "string", ["9.24", "21.09", "21.9", "21.10"], patches.release_order
    )
    assert sort_keys == sorted(sort_keys)


def test_release_order_is_null_for_invalid_major_minor_versions(spark):
    invalid_patches = [
        "22",
        "22.beta",
        "21.9\n",
        " 21.9",
        "-1.2",
        "1234567890.1",
        "٢١.٩",
    ]
    assert evaluate(spark, "string", invalid_patches, patches.release_order) == [
        None
    ] * len(invalid_patches)


def test_kda_treats_zero_deaths_as_one_and_propagates_null(spark):
    assert evaluate(
        spark, "bigint", [4, 0, None], lambda x: rates.kda(lit(3), x, lit(7))
    ) == [2.5, 10.0, None]


def test_wilson_interval(spark):
    no_wins, half_wins, all_wins = evaluate(
        spark, "bigint", [0, 5, 10], lambda x: array(*rates.wilson_interval(x, lit(10)))
    )
    assert (no_wins[0], all_wins[1]) == (0.0, 1.0)
    assert half_wins == pytest.approx([0.2366, 0.7634], abs=1e-4)


def test_short_digest(spark):
    expected = hashlib.sha256("pé✦".encode()).hexdigest()[:8]
    assert evaluate(spark, "string", ["pé✦", None], ids.short_digest) == [
        expected,
        None,
    ]


def test_utc_day_and_week_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2026, 3, 1, 23, 59, tzinfo=UTC),
        datetime(2026, 3, 2, tzinfo=UTC),
    ]
    assert evaluate(spark, "timestamp", timestamps, clock.utc_day) == [
        date(2026, 3, 1),
        date(2026, 3, 2),
    ]
    assert evaluate(spark, "timestamp", timestamps, clock.utc_week) == [
        date(2026, 2, 23),
        date(2026, 3, 2),
    ]


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    assert evaluate(
        spark, "bigint", [2**62, -(2**62)], clock.from_epoch_millis
    ) == [None, None]


def test_run_time_is_normalized_to_utc():
    run_time = datetime(2026, 3, 2, 1, 30, tzinfo=timezone(timedelta(hours=2)))
    assert clock.run_date(run_time) == date(2026, 3, 1)
    assert clock.format_utc_timestamp(run_time) == "2026-03-01T23:30:00Z"
    assert clock.lookback_start(datetime(2026, 3, 2, 6), 7) == datetime(
        2026, 2, 23, 6, tzinfo=UTC
    )
