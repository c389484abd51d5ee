"""Test column expressions against Python reference implementations on fuzzed synthetic text."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, lit, parse_json

from lendpulse.functions import call_params
from lendpulse.functions.json_values import as_money, as_timestamp, with_parsed_json
from lendpulse.functions.numbers import truncated_percent
from lendpulse.functions.times import seconds_between
from tests.support import make_df


def damaged(text, alphabet, num_samples=4000):
    """Return distinct random mutations of `text` with up to three characters inserted, replaced or deleted."""
    rng, mutations = random.Random(0), set()
    for _ in range(num_samples):
        chars = list(text)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        mutations.add("".join(chars))
    return sorted(mutations)


def texts(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


def evaluate_expression(spark, values, expression):
    return dict(texts(spark, values).select("text", expression).collect())


def test_json_is_parsed_iff_entire_input_is_valid_object(spark):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    mutations = damaged(
        '{"a": -1.5, "b": ["x\\n", {"c": null}], "d": 20}',
        "{}[]\",:\\'0.e+ \t\n/ñ\ufeff",
    )
    parsed_df = with_parsed_json(
        texts(spark, mutations), "text", "struct<a:variant>", "parsed"
    )
    accepted = dict(parsed_df.select("text", col("parsed").isNotNull()).collect())
    assert accepted == {text: is_object(text) for text in mutations}


@pytest.mark.parametrize(
    ("schema", "value"),
    [
        ("struct<a:string>", '{"a":1}'),
        ("array<struct<a:variant>>", '[{"a":1}]'),
        ("array<map<string,variant>>", "[]"),
    ],
)
def test_json_parser_rejects_input_that_closes_wrapper_array(spark, schema, value):
    injections = [
        f"{value},{second}]{suffix}"
        for second in ("null", value)
        for suffix in ("", "<html>", ",[1")
    ]
    parsed_df = with_parsed_json(
        texts(spark, [value, *injections]), "text", schema, "parsed"
    )
    assert [
        row.text for row in parsed_df.filter(col("parsed").isNotNull()).collect()
    ] == [value]


def test_as_timestamp_parses_only_valid_timestamps_in_expected_format(spark):
    def parse_timestamp(text):
        try:
            format_match = re.fullmatch(
                r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
            )
            return datetime.fromisoformat(text) if format_match else None
        except ValueError:
            return None

    mutations = damaged("2000-02-29 20:50:50.12345", "0123469-:. TZ٣")
    actual = evaluate_expression(
        spark, mutations, as_timestamp(col("text").cast("variant"))
    )
    assert actual == {text: parse_timestamp(text) for text in mutations}


def test_as_money_rounds_to_cents_half_away_from_zero(spark):
    amounts = [
        "1.005",
        "-1.005",
        "2.675",
        "1005e-3",
        "0.0049999999999999999",
        "7",
        "9999999999999999.99",
    ]
    invalid = ["9999999999999999.995", "1e400", '"7"', "true", "null", "[7]"]
    rounded = {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in amounts
    }
    assert evaluate_expression(
        spark, amounts + invalid, as_money(parse_json("text"))
    ) == rounded | dict.fromkeys(invalid)


def test_call_params_are_extracted_by_position_and_name(spark):
    def parse_params(text):
        fields = text.split(":")
        loan = next(
            (
                field.removeprefix("loan=")
                for field in fields
                if field.startswith("loan=")
            ),
            "",
        )
        return [fields[:3][-1].split("=")[-1], loan or None]

    mutations = damaged("loan=1:s=w:d=3:loan=2", ":=\n📞L")
    expression = array(
        call_params.get_value_by_position(col("text"), 3),
        call_params.get_value_by_name(col("text"), "loan"),
    )
    assert evaluate_expression(spark, mutations, expression) == {
        text: parse_params(text) for text in mutations
    }


@pytest.mark.parametrize(
    ("part", "whole", "expected"), [(29, 100, 29), (2, 3, 66), (0, 0, None)]
)
def test_truncated_percent_avoids_floating_point_error(spark, part, whole, expected):
    assert (
        spark.range(1).select(truncated_percent(lit(part), lit(whole))).first()[0]
        == expected
    )


def test_seconds_between_ignores_dst_transition(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [("2022-03-13 01:00", "2022-03-13 02:30:00.25")],
    )
    assert df.select(seconds_between(df.a, df.b)).first()[0] == Decimal("5400.25")
