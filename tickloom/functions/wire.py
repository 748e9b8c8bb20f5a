"""Strict parsing of the JSON wire format, entirely within the JVM.

Nearly all messages use their feed's canonical layout. These take a fast path: one regex validates
the layout and the values are extracted as substrings. The rest fall back to ``from_json``, which
by default ignores text after the first value and coerces types: it reads the number 7 as the
string "7" and the string "NaN" as a number. Two preprocessing steps address these problems:

* Every string, whether key or value, is prefixed with a marker, so the JSON type of a value read
  as text (a *token*) can still be determined.
* The message is wrapped in an array, followed by a sentinel object with an unmarked key. No message
  can produce that key, so finding it in the second element proves the message was a single object.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    element_at,
    exists,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

from tickloom.feeds import MEASURES, SYMBOL_LENGTH, Feed
from tickloom.functions.clock import JSON_TIMESTAMP_OPTIONS
from tickloom.functions.evaluation import let

_STRING_MARKER = "~"
_SENTINEL_KEY = "end"

# Matches a JSON string. The other alternatives match infinity literals that only Spark's parser
# accepts; replacing them with an unclosed quote makes parsing fail.
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)|\+I|INF'
_DECIMAL_PATTERN = r"-?+(?:0|[1-9]\d{0,17}+)(?:\.\d++)?+(?:[eE][-+]?+\d{1,3}+)?+"

# ISO 8601 without a time zone, up to microsecond precision.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"


def decode_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(payload.cast("string"))


def has_canonical_layout(payload: Column, feed: Feed) -> Column:
    """Check whether a payload has exactly the feed's keys, in order, with simple, well-typed values."""
    value_patterns = {
        "symbol": f'"[A-Z]{{1,{SYMBOL_LENGTH}}}+"',
        "timestamp": f'"{_TIMESTAMP_PATTERN}"',
    }
    field_patterns = [
        f'"{key}": ?+{value_patterns.get(key, _DECIMAL_PATTERN)}'
        for key in feed.wire_keys
    ]
    return payload.cast("string").rlike(r"\A\{" + ", ?+".join(field_patterns) + r"\}\z")


def is_json_object(payload: Column) -> Column:
    """Check whether a payload is valid UTF-8 containing exactly one JSON object."""
    return _extract_tokens(payload, []).isNotNull()


def parse_tick(payload: Column, feed: Feed) -> Column:
    """Parse a payload into a struct of ``symbol``, ``event_time``, all measures and ``fault``.

    An invalid timestamp yields a null ``event_time`` without setting ``fault``. Unknown keys and
    other feeds' measures are ignored. For duplicate keys, the last value is used.
    """
    parsed = let(
        _extract_tokens(payload, feed.wire_keys),
        lambda tokens: _parse_tick_from_tokens(payload, tokens, feed),
    )
    return when(
        has_canonical_layout(payload, feed), _parse_canonical_tick(payload, feed)
    ).otherwise(parsed)


def parse_field_types(payload: Column, feed: Feed) -> Column:
    """Return an array with the ``field_name`` and ``json_type`` of each top-level key.

    Returns null unless the payload is exactly one JSON object. Duplicate keys use the last value.
    """

    def field_struct(name: Column, json_type: Column) -> Column:
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    def describe_distinct_fields(entries: Column) -> Column:
        def describe_field(key: Column) -> Column:
            pos = array_position(entries["key"], key).cast("int")
            return field_struct(
                _as_string(key), _json_type(element_at(entries["value"], pos))
            )

        return transform(array_distinct(entries["key"]), describe_field)

    canonical_fields = [
        field_struct(lit(key), lit("number" if key in feed.measures else "string"))
        for key in feed.wire_keys
    ]
    reversed_entries = reverse(
        map_entries(_parse_single_object(payload, "map<string, string>"))
    )
    fast_path = when(has_canonical_layout(payload, feed), array(*canonical_fields))
    return fast_path.otherwise(let(reversed_entries, describe_distinct_fields))


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 text as TIMESTAMP_NTZ; null if it is incomplete, invalid or has a time zone."""
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def encode_json_object(fields: Mapping[str, Column]) -> Column:
    """Encode fields as a UTF-8 JSON object with explicit nulls and microsecond timestamps."""
    record = struct(*[value.alias(key) for key, value in fields.items()])
    return to_json(
        record, {"ignoreNullFields": "false", **JSON_TIMESTAMP_OPTIONS}
    ).cast("binary")


def _parse_single_object(payload: Column, schema: str) -> Column:
    marked = regexp_replace(
        decode_utf8(payload), _STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    wrapped = concat(lit("["), marked, lit(f',{{"{_SENTINEL_KEY}":""}}]'))
    parsed = from_json(wrapped, f"array<{schema}>", {"allowSingleQuotes": "false"})
    return let(
        parsed,
        lambda items: when(get(items, 1)[_SENTINEL_KEY].isNotNull(), get(items, 0)),
    )


def _extract_tokens(payload: Column, keys: Sequence[str]) -> Column:
    """Return a struct of tokens by marked key. Missing keys and JSON nulls both yield null."""
    fields = [f"`{_STRING_MARKER}{key}`: string" for key in keys] + [
        f"{_SENTINEL_KEY}: string"
    ]
    return _parse_single_object(payload, f"struct<{', '.join(fields)}>")


def _build_tick_struct(
    symbol: Column,
    event_time: Column,
    raw_measures: Mapping[str, Column],
    fault: Column,
) -> Column:
    measures = [
        raw_measures.get(name, lit(None)).try_cast("double").alias(name)
        for name in MEASURES
    ]
    key_cols = symbol.alias("symbol"), event_time.alias("event_time")
    return struct(*key_cols, *measures, fault.cast("string").alias("fault"))


def _parse_canonical_tick(payload: Column, feed: Feed) -> Column:
    """Parse a canonical payload by substring, as its quotes and commas appear only as delimiters."""
    text = payload.cast("string")
    substr_index = substring_index
    symbol = substr_index(substr_index(text, '"', 4), '"', -1)
    timestamp = substr_index(substr_index(text, '"', -2), '"', 1)
    raw_measures = {
        name: substr_index(substr_index(text, ",", pos), ":", -1)
        for pos, name in enumerate(feed.measures, 2)
    }
    return _build_tick_struct(
        symbol, timestamp.try_cast("timestamp_ntz"), raw_measures, lit(None)
    )


def _parse_tick_from_tokens(payload: Column, tokens: Column, feed: Feed) -> Column:
    symbol = _as_string(tokens[f"{_STRING_MARKER}symbol"])
    event_time = parse_time(_as_string(tokens[f"{_STRING_MARKER}timestamp"]))
    raw_measures = {name: tokens[f"{_STRING_MARKER}{name}"] for name in feed.measures}
    has_non_numeric = exists(
        array(*raw_measures.values()), lambda t: ~_json_type(t).isin("number", "null")
    )
    fault = (
        when(zeroifnull(length(payload)) == 0, "no_payload")
        .when(decode_utf8(payload).isNull(), "bad_utf8")
        .when(tokens.isNull(), "bad_json")
        .when(has_non_numeric, "bad_measure")
        .when(symbol.isNull() | (length(symbol) > SYMBOL_LENGTH), "bad_symbol")
    )
    return _build_tick_struct(symbol, event_time, raw_measures, fault)


def _json_type(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _as_string(token: Column) -> Column:
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2)))
