"""Unit tests for scalar column expressions."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from depthline.functions import display, json_text, levels, metrics, times
from depthline.schemas import BOOK_SIDE
from tests.building import INFINITY, MIDNIGHT, NAN, at, side
from tests.comparing import collect_rows
from tests.odd_market import EDGE_CASE_TIMESTAMP_TEXTS

SIDE_DDL = BOOK_SIDE.simpleString()


def apply_column_function(spark, function, data_type: str, inputs) -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [
        row["y"] for row in collect_rows(df.select(function(F.col("x")).alias("y")))
    ]


def test_parse_iso_handles_time_zone_formats(spark):
    iso_strings = [
        "2024-03-05T00:00:00",
        "2024-03-05T00:00:00Z",
        "2024-03-05T00:00:00.0z",
        "2024-03-05T02:00:00.000000+02:00",
        "2024-03-04T18:30:00-0530",
    ]
    assert apply_column_function(spark, times.parse_iso, "string", iso_strings) == [
        MIDNIGHT
    ] * len(iso_strings)


def test_parse_iso_returns_null_for_invalid_input(spark):
    assert set(
        apply_column_function(
            spark, times.parse_iso, "string", EDGE_CASE_TIMESTAMP_TEXTS
        )
    ) == {None}


def test_timestamps_are_formatted_in_utc_and_truncated(spark):
    timestamps = [MIDNIGHT, at(-0.000001), at(0.5), None]
    assert apply_column_function(spark, times.iso_text, "timestamp", timestamps) == [
        "2024-03-05T00:00:00+00:00",
        "2024-03-04T23:59:59.999999+00:00",
        "2024-03-05T00:00:00.500000+00:00",
        None,
    ]
    assert apply_column_function(
        spark, lambda ts: times.format_time_of_day(ts, 3), "timestamp", timestamps
    ) == [
        "00:00:00.000",
        "23:59:59.999",
        "00:00:00.500",
        None,
    ]


def test_buckets_round_down_including_before_epoch(spark):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    assert apply_column_function(
        spark, times.minute_bucket, "timestamp", [pre_epoch_ts, at(60)]
    ) == [
        times.EPOCH - timedelta(minutes=1),
        at(60),
    ]
    hours = apply_column_function(
        spark,
        lambda ts: times.bucket_number(ts, times.HOUR),
        "timestamp",
        [pre_epoch_ts],
    )
    assert hours == [-1]
    assert times.ceil_datetime(at(1), times.MINUTE) == times.ceil_datetime(
        at(60), times.MINUTE
    )


def test_amounts_round_half_away_from_zero_and_keep_their_sign(spark):
    amounts = list(map(Decimal, ["1.005", "-1.005", "-0.004", "1234567.1"]))
    assert apply_column_function(
        spark, display.dollar_text, "decimal(18,8)", amounts
    ) == [
        "$1.01",
        "$-1.01",
        "$-0.00",
        "$1234567.10",
    ]
    imbalances = list(map(Decimal, ["0", "-0.0004", "0.9995"]))
    assert apply_column_function(
        spark, display.imbalance_text, "decimal(8,4)", imbalances
    ) == [
        "+0.000",
        "-0.000",
        "+1.000",
    ]


def test_feed_is_healthy_when_absolute_latency_is_at_most_five_seconds(spark):
    def get_status(ts):
        return metrics.health_status(metrics.latency_ms(F.lit(MIDNIGHT), ts))

    timestamps = [at(-5), at(5.0009), at(-5.0001), at(5.001), None]
    assert apply_column_function(spark, get_status, "timestamp", timestamps) == [
        "OK",
        "OK",
        "ERR",
        "ERR",
        "ERR",
    ]


def test_is_json_requires_single_complete_value(spark):
    valid_json = [" {} ", "[1]", "null", '"x"', "1e3", '[{"a": 1, "a": 2}]']
    assert all(apply_column_function(spark, json_text.is_json, "string", valid_json))
    # Synthetic examples of malformed JSON.
    malformed_json = [
        None,
        "",
        "{} x",
        "[1]]",
        "1, 2",
        "[1], 2]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        '1,"a":2',
    ]
    assert not any(
        apply_column_function(spark, json_text.is_json, "string", malformed_json)
    )


def test_decodes_large_side_without_truncation(spark):
    text = json.dumps([[level, -1e-7] for level in range(50_000)])
    assert apply_column_function(
        spark, lambda x: F.size(json_text.decode_side(x)), "string", [text]
    ) == [50_000]


def test_encoded_sides_decode_to_the_same_doubles(spark):
    sides = [
        side([(0.1 + 0.2, 1e-300), (1e22, -5e-324), (-0.0, 123456789.123456789)]),
        [],
        None,
    ]

    def round_trip(original):
        return json_text.decode_side(json_text.encode_side(original))

    assert apply_column_function(spark, round_trip, SIDE_DDL, sides) == sides


def test_parse_first_pair_handles_whitespace_and_exponents(spark):
    texts = ["[[1.5,2]]", "\n[ [ 15e-1 ,\t2.0\r] , [3, 4]]"]
    expected = {"price": Decimal("1.5"), "size": Decimal(2)}
    pairs = apply_column_function(
        spark, lambda x: json_text.parse_first_pair(x, "decimal(28,8)"), "string", texts
    )
    assert pairs == [expected, expected]


def test_all_finite_checks_only_levels_within_depth(spark):
    valid_level = (1.0, 1.0)
    invalid_levels = [None, (None, 1.0), (1.0, NAN), (-INFINITY, 1.0)]
    sides = [side([valid_level, invalid_level]) for invalid_level in invalid_levels]
    assert (
        apply_column_function(spark, levels.all_finite, SIDE_DDL, [*sides, None])
        == [False] * 5
    )
    assert (
        apply_column_function(
            spark, lambda x: levels.all_finite(x, 1), SIDE_DDL, [*sides, []]
        )
        == [True] * 5
    )
