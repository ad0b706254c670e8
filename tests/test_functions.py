"""Tests for the column expressions. Malformed JSON and edge-case texts are synthetic test data."""

import json
from dataclasses import replace
from datetime import datetime
from fractions import Fraction
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from plaudit.functions import payloads, ratios, text, times
from plaudit.functions.addresses import ipv4_number
from plaudit.model.features import collect_stop_words
from plaudit.operators.ingest import TRANSPORT_FIELDS, with_event_payload
from plaudit.operators.records import profile_fields, parse_records
from tests.comparing import assert_rows, records
from tests.rows import at, make_comment_json, make_df, record, request

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in records(df.select(function(F.col("value")).alias("result")))
    ]


def assert_maps_to(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_tokens_keep_leading_and_inner_empty_strings(spark):
    cases = {
        "A  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        " \t ": [],
        None: [],
        "a\u00a0b!": ["a\u00a0b!"],
    }
    assert_maps_to(spark, text.tokens, cases)


@fast_hypothesis_settings
@given(
    st.lists(
        st.text(" \t\n\x0b\f\r\u00a0\u0085\u2003aBÀİΣß,😂", max_size=8),
        min_size=50,
        max_size=100,
    )
)
def test_tokens_match_mllib_tokenizer(spark, texts):
    tokenized_df = Tokenizer(inputCol="text", outputCol="words").transform(
        make_df(spark, zip(texts), "text string")
    )
    assert apply(spark, text.tokens, texts) == [
        row["words"] for row in records(tokenized_df)
    ]


def test_terms_are_alphanumeric_sequences(spark):
    cases = {
        "Città!<br>n°2 x_y": ["città", "br", "n", "2", "x", "y"],
        "perche\u0301😂m²": ["perche", "m²"],
        None: [],
    }
    assert_maps_to(spark, text.terms, cases)


def test_parsers_accept_only_a_single_strict_json_object(spark):
    valid_inputs = [
        '{"a": 1}',
        ' {"a": 1}\n',
        '{"a": 0, "a": 1}',
        '{"_seal": "x"}',
        "{}",
    ]
    invalid_inputs = [
        None,
        "",
        "null",
        "1",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid_inputs += [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":"1"}]',
        '{"a": "\t"}',
    ]
    for parse in (
        payloads.object_members,
        lambda value: payloads.extract_json_fields(value, "a"),
    ):
        cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
        assert_maps_to(
            spark, lambda value, parse=parse: parse(value).isNotNull(), cases
        )


def test_fuzzed_json_validation_matches_python_json(spark):
    rng = Random(7)
    valid_json = make_comment_json(
        comment='è "x" \\', likes=-1.5e3, tags=[True, None], meta={"a": {}}
    )

    def corrupt(body):
        start = rng.randrange(len(body) + 1)
        insertion = "".join(rng.choices('{}[]",:\\ \t\nu0e-.', k=rng.randint(0, 2)))
        return body[:start] + insertion + body[start + rng.choice([0, 1, 3, 10, 999]) :]

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    bodies = [
        corrupt(rng.choice([valid_json, corrupt(valid_json)])) for _ in range(20_000)
    ]
    for parse in (
        payloads.object_members,
        lambda value: payloads.extract_json_fields(value, "comment", "videoId", "meta"),
    ):
        valid_flags = apply(
            spark, lambda value, parse=parse: parse(value).isNotNull(), bodies
        )
        assert [
            body
            for body, is_valid in zip(bodies, valid_flags)
            if is_valid != is_json_object(body)
        ] == []


def test_parses_record_timestamps(spark):
    noon = datetime(2024, 3, 25, 12)
    cases = {
        "2024-03-25T12:00:00": noon,
        "2024-03-25T12:00Z": noon,
        "2024-03-25T14:00:00+02:00": noon,
        "2024-03-25T14:00:00+0200": noon,
        "2024-03-25T09:00-03": noon,
        "2024-03-25T12:00:00.999999999Z": noon.replace(microsecond=999_999),
        "2024-03-25T12:00:00,5Z": noon.replace(microsecond=500_000),
        "20240325T120000Z": noon,
        "2024-03-25T12Z": noon,
        "2024-03-25 13:00:00+01": noon,
        "2024-03-25": datetime(2024, 3, 25),
        20240325: datetime(1970, 8, 23, 6, 18, 45),
        1711368000: noon,
        -1: datetime(1969, 12, 31, 23, 59, 59),
    }
    unparseable = [
        "1711368000",
        1711368000.5,
        10**15,
        10**30,
        True,
        "2024",
        "2024-0325",
        "12:00",
    ]
    unparseable += ["2024-13-01T00:00:00Z", "", None]
    cases |= dict.fromkeys(unparseable)
    bodies_df = make_df(
        spark,
        [(make_comment_json(created_at=timestamp),) for timestamp in cases],
        "body string",
    )
    parsed_rows = records(parse_records(bodies_df, F.col("body")))
    assert dict(zip(cases, (row["created_at"] for row in parsed_rows))) == cases
    assert {row["status"] for row in parsed_rows} == {"accepted"}


def test_timestamps_are_formatted_in_utc_and_rounded_down(spark):
    in_dst_gap = at(days=-15, minutes=150)
    before_epoch = at(days=-19807, microseconds=-1)
    cases = {
        in_dst_gap: "2024-03-10T02:30:00",
        before_epoch: "1969-12-31T23:59:59",
        None: None,
    }
    assert_maps_to(spark, times.iso_seconds, cases, "timestamp")
    assert_maps_to(
        spark,
        times.iso_micros,
        {at(microseconds=250): "2024-03-25T00:00:00.000250Z"},
        "timestamp",
    )


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(-1e30, 1e30)
    | st.text(max_size=5),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["host", "a"]), children),
    max_leaves=3,
)
json_keys = st.sampled_from(
    [*TRANSPORT_FIELDS, "Host", "created_at", "comment", "", "a.b", 'é"']
)


@fast_hypothesis_settings
@given(
    st.lists(
        st.dictionaries(json_keys, json_values, max_size=4), min_size=20, max_size=30
    )
)
def test_event_payload_drops_only_transport_fields(spark, bodies):
    requests_df = make_df(
        spark, [request(1, json.dumps(body)) for body in bodies], "http_requests"
    )
    expected_bodies = [
        {name: value for name, value in body.items() if name not in TRANSPORT_FIELDS}
        for body in bodies
    ]
    for event_time, overrides in (
        ("published", {}),
        ("arrival", {"created_at": "2024-03-25T00:00:00.000000Z"}),
    ):
        events = [
            json.loads(row["record_value"])
            for row in records(with_event_payload(requests_df, event_time))
        ]
        assert events == [body | overrides for body in expected_bodies]


def test_event_payload_distinguishes_whole_floats_from_integers(spark):
    body = '{"a":29.0,"b":"1.0 \\" 2.0","c":[-0.0,3,1.05,{"d":7.0}]}'
    (event,) = records(
        with_event_payload(
            make_df(spark, [request(1, body)], "http_requests"), "published"
        )
    )
    assert event["record_value"] == body


def test_event_payload_preserves_values_not_representable_in_spark_types(spark):
    members = [
        '"a":9007199254740993.0',
        f'"b":{"7" * 42}',
        '"c":1e400',
        '"d":"\\ud83d"',
        '"e":{"x": [1,"]},"], "x":2}',
    ]
    body = ' { "\\u0068ost" : {"a":1},\n' + " , ".join(members) + " } "
    (event,) = records(
        with_event_payload(
            make_df(spark, [request(1, body)], "http_requests"), "published"
        )
    )
    assert event["record_value"] == "{" + ",".join(members) + "}"


def test_duplicate_json_keys_parse_without_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    profile_df = profile_fields(
        make_df(
            spark, [record(0, '{"m":{"a":1,"a":2},"comment":"x"}')], "topic_records"
        )
    )
    assert_rows(
        profile_df.select("field_name", "json_type"),
        [("m", "object"), ("comment", "string")],
    )
    assert_maps_to(
        spark,
        payloads.error_message,
        {'{"error": {"code": 1, "code": 2, "message": "\\u00e8"}}': "è"},
    )


def test_supports_large_stop_word_lists(spark, model):
    edge_case_words = ["l'", "\\", "${x}", "😂", ""]
    large_model = replace(
        model,
        stop_words=(*(f"parola{i}" for i in range(60_000)), "brutto", *edge_case_words),
    )
    assert_maps_to(
        spark,
        lambda value: text.remove_stop_words(text.tokens(value), edge_case_words),
        {" a l' \\ ${x} 😂 a": ["a", "a"]},
    )
    comments_df = make_df(
        spark, [("bello brutto brutto parola59999",)], "comment string"
    )
    assert_rows(large_model.score(comments_df).select("margin"), [(1.5,)])
    assert (
        len(
            collect_stop_words(
                make_df(
                    spark,
                    [(word, True, None) for word in large_model.stop_words],
                    "lexicon",
                )
            )
        )
        == 60_006
    )


def test_converts_ipv4_addresses_to_integers(spark):
    cases = {
        "0.0.0.0": 0,
        "1.2.3.4": 0x01020304,
        "010.001.0.0": 0x0A010000,
        "255.255.255.255": 2**32 - 1,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "1.2.3",
            "1.2.3.4.5",
            "1.2.3.256",
            "1.2.3.4\n",
            "1.2.3.+4",
            "0001.2.3.4",
            "::1",
        ]
    )
    assert_maps_to(spark, ipv4_number, cases)


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    large_int = 10**17
    pairs = [
        (large_int, large_int + 1),
        (1, 3),
        (large_int - 1, large_int),
        (large_int + 1, large_int + 2),
        (0, 5),
        (7, 2),
        (large_int, 3 * large_int + 1),
        (2, 6),
    ]
    df = make_df(spark, pairs, "top bigint, bottom bigint")
    sorted_rows = df.orderBy(
        ratios.fraction_sort_key(F.col("top"), F.col("bottom")), F.desc("top")
    ).collect()
    assert [tuple(row) for row in sorted_rows] == sorted(
        pairs, key=lambda pair: (Fraction(*pair), -pair[0])
    )
