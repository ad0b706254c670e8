"""Strict parsing of untrusted JSON payloads."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that a payload cannot spoof it. It never appears in the output.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches a delimiter (brace, bracket or comma) or all the text between two delimiters.
_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^"{{}}\[\],]++)++|[{{}}\[\],]'
_MEMBER_PATTERN = rf"(?s)\A\s*+({_STRING_PATTERN})\s*+:(.*)"


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def _parse_single_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless the entire text is exactly one JSON object.

    Spark's parser stops after the first value, so it would accept ``{"a": 1} junk``. The text
    is therefore wrapped in an array and followed by a sentinel object. The sentinel is parsed as
    the second element only if there is no trailing content. The parser may also skip a malformed
    field and continue, which can only be detected through a struct's corrupt-record column.
    """
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    parsed = F.from_json(wrapped, f"pair array<{schema}>, damage string", options)

    def unwrap(result: Column) -> Column:
        is_valid = (
            result["damage"].isNull()
            & F.get(result["pair"], 1)[_SENTINEL_FIELD].isNotNull()
        )
        return F.when(is_valid, F.get(result["pair"], 0))

    return _evaluate_once(parsed, unwrap)


def parse_typed_object(text: Column, *fields: str) -> Column:
    """Parse top-level fields, given as DDL, into a struct. Return null unless ``text`` is one matching JSON object."""
    return _parse_single_object(
        text, f"struct<{', '.join([*fields, f'{_SENTINEL_FIELD} string'])}>"
    )


def extract_json_fields(text: Column, *names: str) -> Column:
    """A struct of the named top-level fields, or null if ``text`` is not one JSON object.

    Names match in exact case. Strings are decoded, other values come as JSON text, and absent
    or null fields are null.
    """
    return parse_typed_object(text, *(f"`{name}` string" for name in names))


def object_members(text: Column) -> Column:
    """The top-level members in order, repeats included, or null if ``text`` is not one JSON object.

    Each has its decoded ``name``, and its ``key`` and ``value`` exactly as written. No value is
    converted, so no number is rounded and no escape is lost.
    """

    def make_state(depth: Column, position: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"), position.alias("position"), boundaries.alias("ends")
        )

    def update_state(state: Column, token: Column) -> Column:
        depth = state["depth"]
        position = state["position"] + 1
        boundaries = state["ends"]
        is_boundary = ((depth == 0) & (token == "{")) | (
            (depth == 1) & token.isin(",", "}")
        )
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        return make_state(
            depth + depth_delta,
            position,
            F.when(is_boundary, F.array_append(boundaries, position)).otherwise(
                boundaries
            ),
        )

    def split_members(tokens: Column) -> Column:
        def extract_raw_members(state: Column) -> Column:
            def join_member_tokens(start: Column, index: Column) -> Column:
                return F.array_join(
                    F.slice(
                        tokens, start + 1, F.get(state["ends"], index + 1) - start - 1
                    ),
                    "",
                )

            return F.filter(
                F.transform(state["ends"], join_member_tokens),
                lambda raw_member: raw_member.contains(":"),
            )

        return F.aggregate(
            tokens,
            make_state(F.lit(0), F.lit(0), F.array().cast("array<int>")),
            update_state,
            extract_raw_members,
        )

    def parse_member(raw_member: Column) -> Column:
        def build_member_struct(key: Column) -> Column:
            decoded = F.get(
                F.json_object_keys(F.concat(F.lit("{"), key, F.lit(":0}"))), 0
            )
            name = F.when(key.contains("\\"), decoded).otherwise(
                F.btrim(key, F.lit('"'))
            )
            value = F.btrim(
                F.regexp_extract(raw_member, _MEMBER_PATTERN, 2), F.lit(" \t\r\n")
            )
            return F.struct(name.alias("name"), key.alias("key"), value.alias("value"))

        return _evaluate_once(
            F.regexp_extract(raw_member, _STRING_PATTERN, 0), build_member_struct
        )

    members = F.transform(
        _evaluate_once(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), split_members
        ),
        parse_member,
    )
    return F.when(extract_json_fields(text).isNotNull(), members)


def extract_integer_field(text: Column, name: str) -> Column:
    """Return a top-level field if it is a JSON integer. A quoted number yields null."""
    return F.from_json(text, f"`{name}` bigint", _STRICT_JSON_OPTIONS)[name]


def drop_fields(text: Column, names: Collection[str]) -> Column:
    """Remove the named top-level fields from JSON text. Return null if it is not a single object."""
    remaining_members = F.filter(
        object_members(text), lambda member: ~member["name"].isin(*names)
    )
    serialized_members = F.transform(
        remaining_members,
        lambda member: F.concat(member["key"], F.lit(":"), member["value"]),
    )
    return F.concat(F.lit("{"), F.array_join(serialized_members, ","), F.lit("}"))


def field_names(text: Column) -> Column:
    """Return a JSON object's distinct top-level field names, comma-separated in code-point order."""
    return F.array_join(F.sort_array(F.array_distinct(F.json_object_keys(text))), ",")


def json_type(value: Column) -> Column:
    """Return the type of a raw JSON value: string, number, boolean, null, array or object."""
    type_by_prefix = {
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
        "[": "array",
        "{": "object",
    }
    return F.coalesce(
        *(
            F.when(value.startswith(prefix), type_name)
            for prefix, type_name in type_by_prefix.items()
        ),
        F.lit("number"),
    )


def string_value(value: Column) -> Column:
    """Decode a raw JSON value if it is a string, otherwise return null."""
    decoded = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    return F.when(value.startswith('"'), F.get(decoded, 0))


def _get_member_value(text: Column, name: str) -> Column:
    return F.get(
        F.filter(object_members(text), lambda member: member["name"] == name), 0
    )["value"]


def error_message(body: Column) -> Column:
    """Return the ``error.message`` string from an API error body, or null if there is none."""
    message = _evaluate_once(
        _get_member_value(body, "error"),
        lambda error: _get_member_value(error, "message"),
    )
    return _evaluate_once(message, string_value)
