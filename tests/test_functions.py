"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

import datetime
import json
import math
import re
import sys
import unicodedata
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    spark_hypothesis_settings,
    make_df,
    get_physical_plan,
)
from throngmeter.functions import clock, text
from throngmeter.functions.activity import percent
from throngmeter.functions.sliding import stable_sliding_sum
from throngmeter.functions.strict_json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    Json,
    with_parsed_json,
)
from throngmeter.schemas import DOUBLE, LONG, TEXT, schema

# Edge cases: the epoch, an hour boundary, DST overlaps in New York and Sao Paulo, and the session time zone's DST gap.
TIMESTAMPS_MS = [
    -1,
    0,
    1487077199999,
    1509858000000,
    1509861600000,
    1487467800000,
    1487471400000,
    1489285800123,
]


def test_percent_is_null_for_zero_or_null_divisor(spark):
    df = make_df(
        spark,
        [(1, 8), (-1, 4), (5, 0), (None, 3), (3, None), (2**62, 2**61)],
        schema(a=LONG, b=LONG),
    )
    assert_rows(
        df.select(percent("a", "b")),
        [(12.5,), (-25.0,), (None,), (None,), (None,), (200.0,)],
        ordered=True,
    )


def test_time_buckets_use_utc(spark):
    def expected_buckets(ms: int) -> tuple:
        dt = datetime.datetime.fromtimestamp(ms // 1000, datetime.timezone.utc)
        return ms // 1000, ms // 3600000 * 3600, dt.date(), dt.hour, dt.hour // 3

    df = make_df(spark, zip(TIMESTAMPS_MS), schema(ms=LONG))
    buckets = [
        clock.epoch_seconds("ms"),
        clock.hour_bucket("ms"),
        clock.utc_day("ms"),
        clock.slot_of_day("ms"),
    ]
    assert_rows(
        df.select(*buckets, clock.slot_of_day("ms", 3)),
        map(expected_buckets, TIMESTAMPS_MS),
        ordered=True,
    )


def test_local_datetime_uses_utc_offset_in_effect_at_timestamp(spark):
    zones = ["UTC", "America/New_York", "America/Sao_Paulo", "Asia/Kathmandu"]
    local_time_cols = [
        clock.local_datetime(clock.epoch_seconds("ms"), zone) for zone in zones
    ]
    expected = [
        [
            datetime.datetime.fromtimestamp(ms // 1000, ZoneInfo(zone)).strftime(
                "%Y-%m-%d %H:%M:%S"
            )
            for zone in zones
        ]
        for ms in TIMESTAMPS_MS
    ]
    assert expected[3][1] == expected[4][1] == "2017-11-05 01:00:00"
    assert_rows(
        make_df(spark, zip(TIMESTAMPS_MS), schema(ms=LONG)).select(*local_time_cols),
        expected,
        ordered=True,
    )


def test_sliding_sum_keeps_precision_after_large_value(spark):
    values = {
        0: 2.0**62,
        1: 0.1,
        2: None,
        5: 3.0,
        6: -1 / 3,
        7: 0.0,
        9: 0.0,
        20: None,
        30: 1e-3,
    }
    expected = [
        (
            time,
            math.fsum(
                value or 0
                for other_time, value in values.items()
                if time - 2 <= other_time <= time + 1
            ),
        )
        for time in values
    ]
    sliding_sum = stable_sliding_sum(
        "value", Window.partitionBy("key").orderBy("time"), back=2, ahead=1
    )
    df = make_df(spark, values.items(), schema(time=LONG, value=DOUBLE, key=LONG))
    assert_rows(df.select("time", sliding_sum), expected)


def test_white_space_includes_all_unicode_separators():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set(
        "\t\n\v\f\r\N{ZERO WIDTH NO-BREAK SPACE}"
    )


def test_text_is_stripped_and_parsed_strictly(spark):
    cases = [
        (text.WHITE_SPACE + "a  #B" + text.WHITE_SPACE, "a  #B", False, None, None),
        ("\t# note", "# note", True, None, None),
        ("1", "1", False, 1, True),
        ("0", "0", False, 0, False),
        ("1\n", "1", False, None, None),
        ("+1", "+1", False, None, None),
        ("-007", "-007", False, -7, None),
        (str(-(2**63)), str(-(2**63)), False, -(2**63), None),
        (str(2**63), str(2**63), False, None, None),
        (None, None, None, None, None),
    ]
    df = make_df(spark, cases, schema(s=TEXT))
    parsed = df.select(
        "s",
        text.strip("s"),
        text.is_comment("s"),
        text.parse_integer("s"),
        text.parse_flag("s"),
    )
    assert_rows(parsed, cases, ordered=True)


def _reject_constant(constant: str):
    raise ValueError(constant)


def _expected_member_values(body: str | None) -> tuple:
    """Return the expected accessor results for the JSON member ``a``."""
    try:
        document = json.loads(
            body, parse_constant=_reject_constant, parse_float=Decimal
        )
    except (TypeError, ValueError):
        return (False,)
    is_present = isinstance(document, dict) and "a" in document
    value = document["a"] if is_present else None
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    json_type = json_types.get(type(value), "number") if is_present else None
    count = (
        int(value)
        if json_type == "number"
        or (json_type == "string" and re.fullmatch(r"-?[0-9]+", value))
        else None
    )
    count = count if count is not None and -(2**63) <= count < 2**63 else None
    flag = (
        bool(value) if json_type in ("number", "boolean") and value in (0, 1) else None
    )
    # Python strings can contain unpaired surrogates, but UTF-8 cannot encode them.
    string = value.encode(errors="replace").decode() if json_type == "string" else None
    return True, is_present, value is not None, json_type, string, count, flag


def _assert_matches_python_json(spark, bodies: list[str | None]) -> None:
    member = Json("doc")["a"]
    accessors = [
        member.is_present(),
        member.has_value(),
        member.type(),
        member.string(),
        member.count(),
        member.flag(),
    ]
    df = with_parsed_json(make_df(spark, zip(bodies), schema(body=TEXT)), "body", "doc")
    for body, *actual in df.select("body", member.is_valid(), *accessors).collect():
        assert tuple(actual if actual[0] else actual[:1]) == _expected_member_values(
            body
        ), body


def test_json_parsing_is_strict_and_typed(spark):
    values = [
        "1",
        "0",
        "1.0",
        "1e0",
        "-0.9",
        "1.5e3",
        "1e400",
        "true",
        "false",
        "null",
        "[1]",
        '{"a":1}',
        "NaN",
        "01",
    ]
    values += [
        '"12"',
        '"-12"',
        '"1.5"',
        '"12\\n"',
        '"true"',
        '"\\u0031"',
        '"\t"',
        '"\\x"',
        "1.",
        "+1",
        "'x'",
        "1,",
    ]
    values += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f'"{2**63}"',
        f"{2**63 - 1}.9",
        "9007199254740993.0",
    ]
    values += ["9.223372036854775808e18", "-9.223372036854775808e18", "1e18"]
    bodies = [
        None,
        "",
        " ",
        "7",
        "null",
        "1,2",
        "{}]",
        "{} x",
        "{}{}",
        "\f{}",
        " {}\r\n",
        "[{}",
        '"cut',
        "{}/**/",
    ]
    key_edge_cases = [
        '{"a":1,"a":"2"}',
        '{"a":1,"b":2,"a":null}',
        '{"A":1}',
        '{"\\u0061":3}',
    ]
    _assert_matches_python_json(
        spark, [*bodies, *key_edge_cases, *('{"a":%s}' % value for value in values)]
    )


_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e6, 1e6)
    | st.text()
    | st.integers().map(str)
)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=3,
)
_BODIES = st.builds(
    lambda value, offset, token: (body := json.dumps({"a": value}))[:offset]
    + token
    + body[offset:],
    _VALUES,
    st.integers(0, 30),
    st.sampled_from(["", "", "", " ", ",", "]", "}", '"', "\\", "0", "-"]),
)


@spark_hypothesis_settings(8)
@given(st.lists(_BODIES, min_size=40, max_size=40))
def test_json_parsing_matches_python_on_corrupted_documents(spark, bodies):
    _assert_matches_python_json(spark, bodies)


def test_json_exceeding_parser_limits_is_validated_strictly(spark):
    digits, name = "7" * 5000, "n" * 50_001
    valid = [
        digits,
        f"-0.{digits}e-{'0' * 2000}1",
        f'{{"{name}\\n":1}}',
        *("[" * n + "]" * n for n in (999, 200_000)),
    ]
    valid.append('{"]":' * 1500 + f'"{digits}"' + "}" * 1500)
    invalid = [
        f"0{digits}",
        f'{{"{name}\\x":1}}',
        "[" * 3000 + "1 2" + "]" * 3000,
        "[" * 3000 + "]" * 2999,
    ]
    invalid += [
        f"[{digits},NaN]",
        f"[{digits},'x']",
        f'{digits}}},{{"c":1',
        f"{digits}}}]",
    ]
    bodies = [
        f'{{"a":"{digits}","b":{value},"c":5.{digits}}}' for value in valid + invalid
    ]
    doc = Json("doc")
    df = with_parsed_json(make_df(spark, zip(bodies), schema(body=TEXT)), "body", "doc")
    rows = df.select(
        doc.is_valid(), doc["a"].string() == digits, doc["c"].count(), doc["b"].count()
    ).collect()
    assert [row[0] for row in rows] == [True] * len(valid) + [False] * len(invalid)
    assert [row[1:] for row in rows[: len(valid)]] == [
        (True, 5, None),
        (True, 5, 0),
        *[(True, 5, None)] * 4,
    ]


def test_long_member_names_are_not_truncated_or_merged(spark):
    # Synthetic data: names that share a long prefix, and identical names escaped differently.
    name = "n" * 50_001
    emoji = "\U0001f600"
    escaped_emoji = "\\ud83d\\ude00"
    objects = [
        f'{{"{name}a":"1","x":"{name}","{name}b" :"2","{name}\\"":"3"}}',
        f'{{"{name}a":"1","{name}\\u0061":"2","{name[:25_000]}":"3","{name[:25_001]}":"4"}}',
        f'{{"{emoji * 30_000}":"1","{emoji * 25_000}":"2","{escaped_emoji * 25_000}":"3"}}',
        f'{{"{name[:30_000]}":"1"}}',
    ]
    bodies = [
        f'{{"data":{members},"n":{number}}}'
        for members in objects
        for number in ("7", "7" * 2000)
    ]
    doc = Json("doc")
    df = with_parsed_json(make_df(spark, zip(bodies), schema(body=TEXT)), "body", "doc")
    rows = df.select(
        doc.is_valid(), doc["data"].members().cast("map<string, string>")
    ).collect()
    assert [
        tuple(row) == (True, json.loads(body)["data"])
        for row, body in zip(rows, bodies)
    ] == [True] * len(bodies)


def test_parsing_raises_without_changing_conf_when_duplicate_keys_are_disabled(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(RuntimeError, match="allow_repeated_members"):
        with_parsed_json(make_df(session, [], schema(body=TEXT)), "body", "doc")
    assert session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_body_is_parsed_once_for_multiple_accessors(spark):
    doc = Json("doc")
    df = with_parsed_json(
        spark.range(3).select(F.col("id").cast("string").alias("body")), "body", "doc"
    )
    result = (
        df.withColumn("n", doc["a"].count())
        .filter(doc.is_valid() & (F.col("n") > 1))
        .select(doc["b"].flag())
    )
    assert get_physical_plan(result).count("parseJson") == 1
