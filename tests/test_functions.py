"""Check the rounding, timestamp and JSON functions against Python reference results."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, StructType

from quotemill.functions.documents import json_leaves, parse_document
from quotemill.functions.numbers import round_sql
from quotemill.functions.times import (
    parse_iso_time,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from quotemill.runtime import create_small_dataframe


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", column_fn(col("x"))).collect())


def test_rounds_to_fifteen_significant_digits_then_half_away_from_zero(spark):
    ratios = [
        sign * n / d * 100
        for n in range(1, 1500)
        for d in (800, 20000, 7)
        for sign in (1, -1)
    ]
    edge_cases = [
        0.0,
        1.005,
        2.675,
        1.00499999999,
        5e-324,
        99999999.995,
        1e12 + 0.125,
        1.2345678901234567e18,
        1e300,
    ]

    def round_with_decimal(value):
        decimal_value = Context(prec=15, rounding=ROUND_HALF_UP).create_decimal(value)
        return float(
            decimal_value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=400))
        )

    actual = evaluate(
        spark, lambda _: expr(round_sql("x")), [None, *ratios, *edge_cases], "double"
    )
    assert actual == {None: None} | {
        value: round_with_decimal(value) for value in ratios + edge_cases
    }


def test_parse_iso_time_converts_to_utc_and_returns_null_if_malformed(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    cases = {
        "2024-03-10T02:30:00Z": dst_gap_time,
        "2024-03-10T08:00:00+05:30": dst_gap_time,
        "2024-03-10T08:00+0530": dst_gap_time,
        "2024-03-09 23:30:00,0-03": dst_gap_time,
        "2024-03-10T02:30:00": dst_gap_time,
        "2024-03-10T02:30:00.123456789Z": dst_gap_time.replace(microsecond=123456),
        "2024-03-10": datetime(2024, 3, 10),
        "20240310T023000Z": dst_gap_time,
        "20240310T0800+0530": dst_gap_time,
        "20240310T023000,25": dst_gap_time.replace(microsecond=250000),
        "2024-03-10T08+05:30": dst_gap_time,
        "2024-04-05T12Z": datetime(2024, 4, 5, 12),
        "20240405T12": datetime(2024, 4, 5, 12),
        "20240405": datetime(2024, 4, 5),
        "2024-W10-7T02:30Z": dst_gap_time,
        "2020W535": datetime(2021, 1, 1),
        "2024-070T02:30:00Z": dst_gap_time,
    }
    malformed = [
        None,
        "",
        "now",
        "2024",
        "2024-02-30T00:00:00Z",
        "2024-03-10T25:00:00Z",
        *("20240230", "202403-10", "20240310T2", "20240310T25Z", "2024-03-10T02:3000"),
        *("2024-W53-1", "2024-W00-1", "2023-366", "2024-000"),
        "2024-03-10T02:30:00Z\n",
    ]
    assert evaluate(
        spark, parse_iso_time, [*cases, *malformed]
    ) == cases | dict.fromkeys(malformed)


def test_time_buckets_and_durations_ignore_dst(spark):
    interval = timedelta(minutes=15)
    expected_starts = {
        datetime(2024, 3, 10, 2, 29, 59, 999999): datetime(2024, 3, 10, 2, 15),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45),
    }
    actual = evaluate(
        spark,
        lambda x: time_bucket_start(time_bucket_index(x, interval), interval),
        expected_starts,
        "timestamp_ntz",
    )
    assert actual == expected_starts
    midnight = expr("TIMESTAMP_NTZ '2024-03-10 00:00:00'")
    end_time = datetime(2024, 3, 11, 0, 0, 0, 1)
    durations = evaluate(
        spark, lambda x: seconds_between(midnight, x), [end_time], "timestamp_ntz"
    )
    assert durations == {end_time: 86400.000001}


def test_parse_document_requires_single_valid_document_of_expected_type(spark):
    record_schema = StructType().add("a", "double")
    objects = {
        "{}": (None,),
        ' {"a": 1}\n': (1.0,),
        '{"A": 1}': (None,),
        '{"a": 1, "a": 2}': (2.0,),
        '{"a": [1]}': (None,),
    }
    arrays = {"[]": [], '[{"a": 1}, {"a": "x"}, {"a": 2.5}]': [(1.0,), (None,), (2.5,)]}
    # Synthetic bodies that are malformed or match neither schema.
    invalid = [
        *(None, "", "null", "3", '"{}"', "<html>", "[1]", "[[{}]]"),
        *('{"a": 1', '[{"a": 1}', "{} x", "{}{}", "{},{}", "[]]", "{}]}", "[{},]"),
        *('[]],"closed":true} <html>', '{}],"seal":"x"} <html>', '[]],"more":[1'),
        *("{'a': 1}", '{"a": NaN}', '{"b": 01}', '{"b": "\t"}', '{"b": "\\q"}'),
    ]
    bodies = [*objects, *arrays, *invalid]
    for schema, valid in ((record_schema, objects), (ArrayType(record_schema), arrays)):
        actual = evaluate(
            spark, lambda x, schema=schema: parse_document(x, schema), bodies
        )
        assert actual == dict.fromkeys(bodies) | valid


def walk(value, array_paths=(), indexes=(), keys=()):
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk(member, array_paths, indexes, (*keys, key))
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from walk(
                element, (*array_paths, "__".join(keys)), (*indexes, str(index))
            )
    elif value is not None:
        data_type = {str: "string", bool: "boolean"}.get(type(value), "double")
        leaf_value = {"string": str, "boolean": json.dumps, "double": float}[data_type](
            value
        )
        location = (
            ("__".join(array_paths), ".".join(indexes)) if array_paths else (None, None)
        )
        yield *location, "__".join(keys) if keys else "value", data_type, leaf_value


KEYS = st.text('aA.[{>"é', max_size=3)
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
SCALARS = st.none() | st.booleans() | NUMBERS | KEYS
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(KEYS, inner), max_leaves=12
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(KEYS, VALUES, max_size=4), min_size=8, max_size=12))
def test_json_leaves_match_recursive_traversal(spark, documents):
    deeply_nested = json.loads('{"a": [' * 40 + "1" + "]}" * 40)
    for text, leaves in evaluate(
        spark, json_leaves, map(json.dumps, [*documents, deeply_nested])
    ).items():
        actual = [
            (
                *leaf[:3],
                leaf.kind,
                float(leaf.text) if leaf.kind == "double" else leaf.text,
            )
            for leaf in leaves
        ]
        assert Counter(actual) == Counter(walk(json.loads(text)))
