from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from playlog.functions.json_text import parse_json
from playlog.functions.times import epoch_ms, local_date, local_hour
from playlog.functions.values import (
    all_non_empty,
    finite_or_null,
    from_array_text,
    to_array_text,
)
from tests.helpers import make_df, millis_to_datetime, iso_to_millis, to_sorted_tuples


def evaluate(spark, expression, inputs, data_type="string") -> list:
    df = make_df(spark, f"position int, x {data_type}", list(enumerate(inputs)))
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("position", expression.alias("result"))
        )
    ]


def test_epoch_ms_parses_valid_timestamps(spark):
    cases = {
        "2024-09-23T15:02:15.005Z": 1727103735005,
        "2024-09-23 15:02:15.005": 1727103735005,
        "2024-09-23T17:32:15.0059999999+02:30": 1727103735005,
        "2024-09-23T10:02:15-05:00": 1727103735000,
        "1969-12-31T23:59:59.9995Z": -1,
    }
    assert evaluate(spark, epoch_ms(col("x")), cases) == list(cases.values())


def test_epoch_ms_returns_null_for_invalid_timestamps(spark):
    inputs = [
        None,
        "",
        "2024-09-23",
        "2023-02-30T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00Z\n",
        " 2024-01-01T10:00:00Z",
        "2024-01-01T10:00:00 CET",
    ]
    assert evaluate(spark, epoch_ms(col("x")), inputs) == [None] * len(inputs)


def test_local_date_and_hour_respect_time_zone_and_dst(spark):
    timestamps = [
        millis_to_datetime(iso_to_millis(t))
        for t in ("2024-01-31T23:30:00Z", "2024-07-31T21:59:59Z")
    ]
    berlin = "Europe/Berlin"
    utc_dates, berlin_dates = (
        evaluate(spark, local_date("x", zone), timestamps, "timestamp")
        for zone in ("UTC", berlin)
    )
    assert utc_dates == [date(2024, 1, 31), date(2024, 7, 31)]
    assert berlin_dates == [date(2024, 2, 1), date(2024, 7, 31)]
    assert evaluate(spark, local_hour("x", berlin), timestamps, "timestamp") == [0, 23]


def test_parse_json_returns_null_unless_entire_input_is_valid(spark):
    # Synthetic inputs, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "[",
        '[{"a":1},',
        '[{"a":1}] x',
        '[{"a":1}]]',
        '[{"a":1},]',
        "[],[]",
    ]
    lenient_forms = ["[{'a':1}]", '[{"a":1,"b":NaN}]', '[{"a":01}]', '{"a":1}', "null"]
    injections = [
        '[{"a":1}]],"x":[',
        '[{"a":1}]],"whole":true}',
        '[]],"value":[[{"a":1}]',
    ]
    inputs = malformed + lenient_forms + injections
    assert evaluate(spark, parse_json("x", "array<struct<a:int>>"), inputs) == [
        None
    ] * len(inputs)


def test_parse_json_type_mismatch_does_not_affect_other_fields(spark):
    text = ' [{"b":"x","a":"many","c":[1]}, null, {"a":2,"A":3}]\n'
    (parsed,) = evaluate(
        spark, parse_json("x", "array<struct<a:int,b:string>>"), [text]
    )
    assert parsed == [{"a": None, "b": "x"}, None, {"a": 2, "b": None}]


def test_array_text_serialization_and_parsing(spark):
    arrays = [["pop", "rock"], [], [None, ""], None]
    expected = ['{"pop","rock"}', "{}", '{""}', None]
    assert evaluate(spark, to_array_text("x"), arrays, "array<string>") == expected
    parsed = evaluate(
        spark, from_array_text(col("x")), ['{"a,b","c"}', "{}", "{a}", '{"a",}']
    )
    assert parsed == [["a,b", "c"], [], None, None]


def test_all_non_empty_rejects_only_null_and_empty_string(spark):
    assert evaluate(spark, all_non_empty(["x"]), [None, "", " ", "None"]) == [
        False,
        False,
        True,
        True,
    ]


def test_non_finite_numbers_become_null(spark):
    numbers = [-1.5, float("nan"), float("inf"), float("-inf")]
    assert evaluate(spark, finite_or_null("x"), numbers, "double") == [
        -1.5,
        None,
        None,
        None,
    ]
