"""Tests for column expressions, checked against plain Python or hand-computed values."""

import hashlib
import json
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farelake.functions import hashing, money, parsing, strict_json, times
from farelake.operators.frames import local_rows
from tests.support import collect_sorted_rows, evaluate_expression

EPOCH = datetime(1970, 1, 1)

# The second timestamp falls in a DST gap in the test session's time zone.
TIMESTAMPS = [
    datetime(2019, 1, 31, 23, 59, 59, 999_999),
    datetime(2019, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(9999, 12, 31, 23, 59, 59),
]

NON_NUMERIC_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        ".",
        "-",
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "$9.50",
        "1 2",
        "1\n",
        "١",
    ]
)

CONVERSION_CASES = {
    "double": {
        "12": 12.0,
        " -0.35 ": -0.35,
        ".43": 0.43,
        "2.": 2.0,
        "+02": 2.0,
        "9" * 400: None,
    },
    "int": {
        " 12 ": 12,
        "-02": -2,
        "+7": 7,
        "1.0": None,
        "1.": None,
        "1.5": None,
        "2147483648": None,
    },
    "bigint": {
        "2147483648": 2**31,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    },
    "decimal(18,2)": {
        "7.125": Decimal("7.13"),
        "-7.125": Decimal("-7.13"),
        "2.": Decimal(2),
        "1" * 17: None,
    },
}


@pytest.mark.parametrize("data_type", CONVERSION_CASES)
@pytest.mark.parametrize("short_cut", [False, True])
def test_parse_accepts_only_plain_decimal_notation(spark, data_type, short_cut):
    cases = CONVERSION_CASES[data_type] | NON_NUMERIC_CASES
    value_col = F.col("value")
    parsed = parsing.parse(
        value_col,
        data_type,
        plain=value_col.rlike(parsing.PLAIN_LINE_PATTERN) if short_cut else None,
    )
    assert dict(zip(cases, evaluate_expression(spark, parsed, cases))) == cases


def test_lenient_integer_parsing_allows_only_zero_fractional_part(spark):
    cases = {
        "1.0": 1,
        " 2. ": 2,
        "-.0": 0,
        "9007199254740993.00": 2**53 + 1,
        "1.5": None,
    } | NON_NUMERIC_CASES
    parsed = parsing.parse(F.col("value"), "bigint", lenient=True)
    assert dict(zip(cases, evaluate_expression(spark, parsed, cases))) == cases


def test_parse_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        "2019-02-30 08:00:00",
        "2019-1-5 08:00:00",
        "2019-01-05",
        "2019-01-05T08:00:00",
    ]
    invalid += [
        "2019-01-05 24:00:00",
        "2019-01-05 08:00:60",
        " 2019-01-05 08:00:00",
        "2019-01-05 08:00:00.5",
    ]
    parsed = evaluate_expression(
        spark,
        parsing.parse(F.col("value"), "timestamp_ntz"),
        [str(TIMESTAMPS[1]), *invalid],
    )
    assert parsed == [TIMESTAMPS[1]] + [None] * len(invalid)


def test_row_hash_supports_three_output_formats_and_treats_null_as_empty(spark):
    columns = [F.lit("é"), "value", F.lit("4")]
    delimited_hashes = (
        hashing.row_hash(columns, "|", output_format)
        for output_format in ("HEX", "bytes")
    )
    hashes = F.struct(hashing.row_hash(columns), *delimited_hashes)
    concat_md5 = hashlib.md5("é4".encode())
    delimited_md5 = hashlib.md5("é||4".encode())
    expected = (
        concat_md5.hexdigest(),
        delimited_md5.hexdigest().upper(),
        delimited_md5.digest(),
    )
    assert evaluate_expression(spark, hashes, [None]) == [expected]


def test_format_plain_number_omits_trailing_zeros_and_exponent(spark):
    cases = {
        7.0: "7",
        0.5: "0.5",
        -0.0: "0",
        -12.25: "-12.25",
        1e7: "10000000",
        1e-5: "0.00001",
        None: None,
    }
    assert evaluate_expression(
        spark, hashing.format_plain_number(F.col("value")), cases, "double"
    ) == list(cases.values())


def test_surrogate_keys_match_if_and_only_if_values_match(spark):
    rows = [
        (12, 34, 0.0),
        (12, 34, -0.0),
        (123, 4, 0.0),
        (None, 1, 0.0),
        (1, None, 0.0),
        (1, None, 0.0),
    ]
    key_sql = hashing.surrogate_key_sql(["a", "b", "c"], doubles=["c"])
    keys = [
        key
        for (key,) in local_rows(spark, rows, "a int, b int, c double")
        .selectExpr(key_sql)
        .collect()
    ]
    assert [keys.index(key) for key in keys] == [0, 0, 2, 3, 4, 4]


def test_epoch_millis_floors_and_round_trips(spark):
    millis = [
        (timestamp - EPOCH) // timedelta(milliseconds=1) for timestamp in TIMESTAMPS
    ]
    assert (
        evaluate_expression(
            spark, times.epoch_millis("value"), TIMESTAMPS, "timestamp_ntz"
        )
        == millis
    )
    round_tripped = evaluate_expression(
        spark,
        times.from_epoch_millis(F.col("value")),
        [*millis, 2**63 - 1, -(2**63)],
        "bigint",
    )
    assert round_tripped == [EPOCH + timedelta(milliseconds=ms) for ms in millis] + [
        None,
        None,
    ]


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    starts = evaluate_expression(
        spark,
        times.window_start(F.col("value"), 10),
        [-1, 0, 599_999, 600_000],
        "bigint",
    )
    assert starts == [EPOCH + timedelta(minutes=minutes) for minutes in (-10, 0, 0, 10)]


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2019-01-01 00:00:59", "2019-01-01 00:01:00", 1, 1),
        ("2019-01-01 00:01:00", "2019-01-01 00:00:59.5", -1, -1),
        ("2019-01-01 00:00:00", "2019-01-01 00:00:59.9", 0, 59),
        ("2019-03-10 01:30:00", "2019-03-10 03:30:00", 120, 7200),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1, 40),
    ],
)
def test_timestamp_diff_in_minutes_and_seconds(spark, start, end, minutes, seconds):
    bounds = [f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in (start, end)]
    diff_df = spark.range(1).select(
        F.expr(times.minute_diff_sql(*bounds)), times.seconds_between(*bounds)
    )
    assert diff_df.first() == (minutes, seconds)


def test_month_start_and_formatting_ignore_session_time_zone(spark):
    expression = F.struct(times.month_start("value"), times.time_text("value", "T"))
    expected = [
        (date(ts.year, ts.month, 1), ts.isoformat(timespec="seconds"))
        for ts in TIMESTAMPS
    ]
    assert (
        evaluate_expression(spark, expression, TIMESTAMPS, "timestamp_ntz") == expected
    )


def test_round_to_cents_rounds_half_away_from_zero_and_overflows_to_null(spark):
    rounded = evaluate_expression(
        spark,
        money.round_to_cents(F.col("value"), 10),
        [2.675, -0.125, 1e8, None],
        "double",
    )
    assert rounded == [Decimal("2.68"), Decimal("-0.13"), None, None]


def test_exact_sum_preserves_half_cent_precision(spark):
    amounts_df = local_rows(spark, [[1e9], [0.005], [-1e9]], "amount double")
    assert amounts_df.agg(money.round_to_cents(money.exact_sum("amount"))).first()[
        0
    ] == Decimal("0.01")


def test_out_of_range_amounts_null_only_their_group_and_never_cancel_out(spark):
    rows = [(1, 1e300), (1, 2.0), (2, None), (2, 2.0), (3, 1e20), (3, -3e20), (3, 5.0)]
    amounts_df = local_rows(spark, rows, "key int, amount double")
    sums_df = amounts_df.groupBy("key").agg(
        money.round_to_cents(money.exact_sum("amount"))
    )
    assert collect_sorted_rows(sums_df) == [(1, None), (2, 2), (3, None)]


def test_strict_json_accepts_only_a_single_complete_value(spark):
    valid = [' {"a": 1} ', "[]", '["],", {"b": [1]}]', "17", '{"a": 1, "a": 2}']
    malformed = [
        None,
        "",
        " ",
        "[1",
        "[1] x",
        "[1],[2]",
        "[1]]",
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        "[NaN]",
    ]
    # Inputs crafted to mimic the wrapper that the parser adds around the value.
    adversarial = [
        '{}],"farelake_end":true} junk',
        '{},"end":null} junk',
        '{},"x":1',
        '1,"value":{}',
        '{}],"x":[1',
    ]
    actual = evaluate_expression(
        spark,
        strict_json.parse_strict_json(F.col("value"), "string").isNotNull(),
        [*valid, *malformed, *adversarial],
    )
    assert actual == [True] * len(valid) + [False] * len(malformed + adversarial)


def test_strict_json_accepts_only_a_single_complete_value_of_declared_type(spark):
    payloads = [
        " [1, null] ",
        "[]",
        None,
        "",
        "null",
        "[1",
        "[1] x",
        "[1],[2]",
        "[1],null",
        "[1],null]",
        "{}",
    ]
    parsed = strict_json.parse_strict_json(F.col("value"), "array<int>")
    assert evaluate_expression(spark, parsed, payloads) == [[1, None], []] + [None] * 9


def test_corrupted_array_parsing_matches_stdlib_json(spark):
    valid = json.dumps(
        [{"a": 'x"]', "b": [1, {"c": None}]}, "{}", 2.5, None, [], {"a": "é"}, {}]
    )
    corrupted = [
        valid[:i] + char + valid[i + 1 :]
        for i in range(len(valid))
        for char in ("", *'"{}[],:\\x')
    ]
    payloads = [
        valid,
        '[{"a":"1","a":"2"},{"b":"1"}]',
        *corrupted,
        *(valid[:i] for i in range(len(valid))),
    ]

    def get_object_flags(payload):
        with suppress(ValueError):
            return (
                [isinstance(item, dict) for item in value]
                if isinstance(value := json.loads(payload), list)
                else None
            )

    objects = strict_json.parse_object_array(F.col("value"), "map<string,string>")
    expression = F.struct(
        strict_json.strict_array_length(F.col("value")),
        F.transform(objects, lambda obj: obj.isNotNull()),
    )
    expected = [
        (None if flags is None else len(flags), flags)
        for flags in map(get_object_flags, payloads)
    ]
    assert evaluate_expression(spark, expression, payloads) == expected


def test_strict_array_length_handles_150_mb_array(spark):
    record = F.concat(
        F.lit('{"note":"'), F.repeat(F.col("id").cast("string"), 1000), F.lit('"},')
    )
    payload = F.concat(F.lit("["), F.repeat(record, 150_000), F.lit("{}]"))
    assert spark.range(1).select(strict_json.strict_array_length(payload)).first() == (
        150_001,
    )
