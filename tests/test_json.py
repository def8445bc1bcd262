"""Tests for lossless JSON parsing and canonical serialization. All payloads are synthetic."""

import json
import random

from pyspark.sql.functions import col

from millrace.functions.json_text import to_sorted_json
from millrace.functions.maps import STRING_MAP_TYPE, has_unique_names
from millrace.operators.cdc.changes import judge_changes
from millrace.operators.common.json_objects import with_json_object
from millrace.operators.metrics.events import decode_metrics
from tests.building import make_df, make_log_df, collect_sorted


def read(spark, payloads, payload_type="string"):
    df = make_df(spark, enumerate(payloads), f"place int, payload {payload_type}")
    return with_json_object(df, "members", "payload", STRING_MAP_TYPE, has_unique_names)


def assert_parses_to(spark, cases: dict, payload_type="string"):
    actual = [
        members
        for _, members in collect_sorted(
            read(spark, cases, payload_type), "place", "members"
        )
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_parsing_matches_stdlib_on_fuzzed_payloads(spark):
    rng = random.Random(4)
    fragments = [
        ":",
        ",",
        "}",
        "{",
        '"',
        "\\",
        "'",
        " ",
        "1.50",
        "-0",
        "7",
        "é",
        "\n",
        "a",
    ]
    literals = ["1.50", "-0", "0.10e+3", "7", "1" * 30, "true", "null", "01", "1."]

    def generate_string():
        return json.dumps(
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
            ensure_ascii=rng.random() < 0.5,
        )

    def generate_payload():
        colon = rng.choice([":", " :\t"])
        members = {
            generate_string(): rng.choice(
                [generate_string(), generate_string(), rng.choice(literals)]
            )
            for _ in range(3)
        }
        payload = (
            "{"
            + ",".join(
                f'"{n}{name[1:]}{colon}{value}'
                for n, (name, value) in enumerate(members.items())
            )
            + "}"
        )
        return payload if rng.random() < 0.9 else payload[: rng.randrange(len(payload))]

    def parse_with_stdlib(payload):
        try:
            members = json.loads(payload, parse_float=str, parse_int=str)
        except ValueError:
            return None
        return {
            name: "true" if value is True else value for name, value in members.items()
        }

    assert_parses_to(
        spark,
        {
            payload: parse_with_stdlib(payload)
            for payload in (generate_payload() for _ in range(5000))
        },
    )


def test_json_scalars_preserve_original_text(spark):
    assert_parses_to(
        spark,
        {
            '{"a":1.50,"b" : -0 ,"c":1E+3,"d":true,"e":null}': {
                "a": "1.50",
                "b": "-0",
                "c": "1E+3",
                "d": "true",
                "e": None,
            },
            '{"long":12345678901234567890.123}': {"long": "12345678901234567890.123"},
            r'{"a":":1.50,","b\\":2.0,"c":"\":3.0}","it\u0027s":4.0}': {
                "a": ":1.50,",
                "b\\": "2.0",
                "c": '":3.0}',
                "it's": "4.0",
            },
            """{"o'clock":1.10,"at":"01:07.70"}\n""": {
                "o'clock": "1.10",
                "at": "01:07.70",
            },
            """{a:1.50,'b':'":2.0'}""": {"a": "1.50", "b": '":2.0'},
        },
    )


def test_payload_cannot_break_out_of_json_wrapper(spark):
    # Synthetic, intentionally malformed JSON.
    valid_payloads = ['{"op_type":"I","after":{"seq_no":"1"}}', '{"id":"a","num":1}']
    log_df = make_log_df(
        spark,
        *[
            payload + suffix
            for payload in valid_payloads
            for suffix in ('],"x":[', '],"closed":true} junk')
        ],
    )
    for decode in (judge_changes, decode_metrics):
        assert collect_sorted(decode(log_df), "reject_reason") == [("malformed",)] * 4


def test_parsing_returns_null_unless_payload_is_single_valid_object(spark):
    # Synthetic, intentionally malformed JSON.
    invalid_payloads = [
        None,
        "",
        "null",
        "42",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        '{"a":01}',
        '{"a":1.}',
        '{"a":NaN}',
        '{"a":1',
        '{"a":1,"a":2}',
        '{"a":1}],"x":[',
        '{"a":1}],"x":[1',
        '{"a":1},{}],"x":[1',
        '{"a":1}],"closed":true} junk',
        '{}],"found":[{"a":1}',
        '{"a":1},{"end":"guess"}]}',
    ]
    assert_parses_to(spark, dict.fromkeys(invalid_payloads))


def test_invalid_utf8_is_replaced(spark):
    assert_parses_to(spark, {b'{"a":"x\xffy"}': {"a": "x\ufffdy"}}, "binary")


def test_large_payload_is_parsed_without_truncation(spark):
    note = '\\"x: 1.0,' * 200_000
    assert_parses_to(
        spark,
        {
            f'{{"note":"{note}","n":1.50}}': {
                "note": note.replace("\\", ""),
                "n": "1.50",
            }
        },
    )


def test_json_keys_are_sorted_bytewise(spark):
    serialized_df = read(spark, ['{"😀":null,"b":"\\t/é","\uff21":"","B":"1"}']).select(
        to_sorted_json(col("members"))
    )
    assert collect_sorted(serialized_df) == [
        ('{"B":"1","b":"\\t/é","\uff21":"","😀":null}',)
    ]
