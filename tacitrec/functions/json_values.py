"""Strict parsing of JSON numbers and object members."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tacitrec.functions.measures import finite_or_null

MEMBER_SCHEMA = "struct<name:string,string_value:string,long_value:bigint,float_value:double,bool_value:string>"

_MEMBER_TYPE = pa.struct(
    [
        ("name", pa.string()),
        ("string_value", pa.string()),
        ("long_value", pa.int64()),
        ("float_value", pa.float64()),
        ("bool_value", pa.string()),
    ]
)
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_TYPE_PATTERNS = {
    "boolean": "^BOOLEAN",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_SEPARATORS_PATTERN = re.compile(r"[ \t\r\n,:]*")
_STRING_OR_SPACE_PATTERN = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")|[ \t\r\n]+')
_LONE_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")


def json_number(text: str) -> Column:
    """Parse a string column as a double; return null unless the whole value is a JSON number and finite as a double."""
    return when(
        col(text).rlike(_NUMBER_PATTERN), finite_or_null(col(text).try_cast("double"))
    )


def typed_members(text: Column | str) -> Column:
    """Parse the top-level members of a JSON object into an array of typed structs, sorted by name.

    Returns null unless the text is exactly one valid object. For duplicate keys, the last value is kept.
    Exactly one value field is set per member:

    * ``long_value`` for a number with no fraction or exponent that fits in 64 bits, ``float_value`` for other numbers;
    * ``bool_value`` for a boolean, as ``True`` or ``False``;
    * ``string_value`` for a string, a null (as ``None``), or an array or object (as compact JSON).

    Uses a Python UDF because Spark's JSON functions do not preserve the source text of nested values. When the
    keys are known in advance, :func:`extract_json_members` avoids the UDF.
    """

    @arrow_udf(f"array<{MEMBER_SCHEMA}>")
    def parse_members(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_members(text) for text in texts.to_pylist()], pa.list_(_MEMBER_TYPE)
        )

    return parse_members(text)


def extract_json_members(text: str, *names: str) -> Column:
    """Extract the named top-level members as a struct of variants; null unless the text is one valid JSON object.

    For duplicate keys, the last value is kept. Spark's parser ignores trailing content, so a sentinel object holding
    the hash of the input is appended and must be parsed directly after the first object.
    """
    checksum = xxhash64(text)
    fields_ddl = ", ".join(f"`{name}`: variant" for name in names)
    wrapped_json = concat(lit("["), text, lit(',{"_seal":'), checksum, lit("}]"))
    parsed = from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = transform(
        array(parsed),
        lambda arr: when(
            (size(arr) == 2) & (get(arr, 1)["_seal"] == checksum), get(arr, 0)
        ),
    )
    return validated[0]


def cast_variant(variant_col: str, data_type: str) -> Column:
    """Cast a variant to ``boolean``, ``bigint`` or ``double``; null if it has another JSON type, such as string."""
    type_matches = schema_of_variant(variant_col).rlike(
        _VARIANT_TYPE_PATTERNS[data_type]
    )
    return when(type_matches, try_variant_get(variant_col, "$", data_type))


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _members(text: str | None) -> list[dict] | None:
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    )
    try:
        if text is None or not isinstance(decoder.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    raw_values = {}
    cursor = _SEPARATORS_PATTERN.match(text, text.index("{") + 1).end()
    while text[cursor] != "}":
        name, cursor = decoder.raw_decode(text, cursor)
        start = _SEPARATORS_PATTERN.match(text, cursor).end()
        _, end = decoder.raw_decode(text, start)
        raw_values[_replace_lone_surrogates(name)] = text[start:end]
        cursor = _SEPARATORS_PATTERN.match(text, end).end()
    return [
        {"name": name, **_parse_typed_value(raw_values[name])}
        for name in sorted(raw_values)
    ]


def _parse_typed_value(raw_value: str) -> dict:
    if raw_value[0] == '"':
        return {"string_value": _replace_lone_surrogates(json.loads(raw_value))}
    if raw_value[0] in "[{":
        return {"string_value": _STRING_OR_SPACE_PATTERN.sub(r"\1", raw_value)}
    if raw_value == "null":
        return {"string_value": "None"}
    if raw_value in ("true", "false"):
        return {"bool_value": raw_value.capitalize()}
    if _INTEGER_PATTERN.fullmatch(raw_value) and -(1 << 63) <= int(raw_value) < 1 << 63:
        return {"long_value": int(raw_value)}
    return {"float_value": float(raw_value)}


def _replace_lone_surrogates(text: str) -> str:
    return _LONE_SURROGATE_PATTERN.sub("�", text)
