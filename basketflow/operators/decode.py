"""Decoding message bytes into typed event rows.

Decoding never fails: the value is read as UTF-8 JSON against a declared schema. A
missing field or JSON null is null, an unknown field is ignored, a value of the wrong
type is null wherever it stands while its siblings survive, and a message that is not
one JSON object -- truncated text, an empty or null value, invalid UTF-8, an array, an
object with more text behind it -- gives a row whose event fields are all null. Times
are zone-less ISO text read as UTC. Carts may write ids and other texts as numbers,
which then count as their text.

``from_json`` reads ``true``, numbers and whole objects as text, and accepts some
other mismatches. Nearly all messages have none of that, so they are parsed once, as
the only element of an array, which also shows text behind the object. Only messages
that the parser flags, or whose texts look like such a value, are checked field by
field and parsed again without what does not belong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow import schemas

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
NUMBER = r"-?\d[\d.eE+-]*"


def one_value(text: Column) -> Column:
    """True when the text is a single JSON value with nothing after it; null or false otherwise."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def is_object(text: Column) -> Column:
    """True when the text starts with a well-formed JSON object, in double quotes."""
    broken = F.from_json(text, T.StructType([T.StructField(CORRUPT, T.StringType())]), JSON_OPTIONS)[CORRUPT]
    return F.json_object_keys(text).isNotNull() & broken.isNull()


def _as_written(schema: T.StructType) -> T.StructType:
    """``schema`` with times as the text they are written in."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema])


def iso_time(text: Column) -> Column:
    """Zone-less ISO date and time, with or without a fraction, as UTC; anything else is null."""
    shaped = F.substring(text, 11, 1).isin("T", " ") & (F.substring(text, 14, 1) == ":")
    return F.when(shaped, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _names(schema: T.StructType, *kinds: type) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, kinds)]


def _looks_mistyped(text: Column, event: Column, schema: T.StructType, numbers: bool) -> Column:
    """True when a text field may hold what was no text, or a number field what was no number."""
    texts = [event[name] for name in _names(schema, T.StringType)]
    for f in schema:
        if isinstance(f.dataType, T.ArrayType):
            texts += [event[f.name][name] for name in _names(f.dataType.elementType, T.StringType)]
    values = rf"true\x01|false\x01|[\[{{]{'' if numbers else rf'|{NUMBER}' + chr(92) + 'x01'}"
    odd_text = F.concat_ws("\x01", F.lit(""), *texts, F.lit("")).rlike(rf"\x01(?:{values})") if texts else F.lit(False)
    return odd_text | text.contains('NaN"') | text.contains('Infinity"') | text.contains('INF"')


def _of_type(fields: Column, schema: T.StructType, numbers: bool) -> Column:
    """``fields``, a map from names to variants, without values whose type ``schema`` does not declare."""
    texts, amounts = _names(schema, T.StringType, T.TimestampType), _names(schema, T.DoubleType, T.IntegerType)
    ids = _names(schema, T.StringType) if numbers else []

    def fits(name: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return (name.isin(texts) & (kind == "STRING")) | (name.isin(amounts + ids) & number)

    return F.map_filter(fields, fits)


def _strict_event(text: Column, schema: T.StructType, numbers: bool) -> Column:
    """The event after removing every value of the wrong type."""
    values = F.from_json(text, "map<string,variant>", JSON_OPTIONS)
    plain = F.from_json(F.to_json(_of_type(values, schema, numbers)), _as_written(schema), JSON_OPTIONS)
    columns = []
    for f in schema:
        value = plain[f.name]
        if isinstance(f.dataType, T.ArrayType):
            lines = F.try_variant_get(values[f.name], "$", "array<variant>")
            clean = F.transform(lines, lambda line: _of_type(F.try_variant_get(line, "$", "map<string,variant>"), f.dataType.elementType, numbers))
            value = F.from_json(F.to_json(clean), f.dataType, JSON_OPTIONS)
        columns.append(value.alias(f.name))
    return F.struct(*columns)


def parse_event(value: Column | str, schema: T.StructType, numbers_as_text: bool = False) -> Column:
    """An array with the struct of the declared event fields, all null for unreadable bytes."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    written = _as_written(schema)
    wrapper = T.StructType([T.StructField("event", T.ArrayType(written)), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"event":['), text, F.lit("]}")), wrapper, JSON_OPTIONS)
    empty = F.lit(None).cast(written)

    def check(found: Column) -> Column:
        event = F.get(found["event"], F.lit(0))
        good = found[CORRUPT].isNull() & (F.size(found["event"]) == 1) & event.isNotNull()
        one_object = F.coalesce(one_value(text), F.lit(False)) & is_object(text)
        return (
            F.when(~F.is_valid_utf8(text), empty)
            .when(good & ~_looks_mistyped(text, event, schema, numbers_as_text), event)
            .when(one_object, _strict_event(text, schema, numbers_as_text))
            .otherwise(empty)
        )

    def typed(event: Column) -> Column:
        times = _names(schema, T.TimestampType)
        return F.struct(*[(iso_time(event[f.name]) if f.name in times else event[f.name]).alias(f.name) for f in schema])

    # Each step binds its input to a variable, so that a message is parsed once.
    return F.transform(F.transform(F.array(parsed), check), typed)


def select_fields(schema: T.StructType, fields: list[str] | None) -> T.StructType:
    """``schema`` limited to ``fields`` (in declared order); all fields when None."""
    if fields is None:
        return schema
    wanted = set(fields)
    return T.StructType([f for f in schema.fields if f.name in wanted])


def decode_messages(
    messages: DataFrame,
    schema: T.StructType,
    keep: tuple[str, ...] = ("partition", "offset"),
    fields: list[str] | None = None,
) -> DataFrame:
    """One typed row per message, message columns in ``keep`` copied first.

    The parsed struct is unpacked by a generator (``inline`` of a one-element
    array), which filters on event fields cannot be pushed beneath; so each
    message is parsed once even when a validation filter follows. With
    ``fields`` only those event fields are built; the parser skips the rest
    (notably the nested basket) while still rejecting malformed text.
    """
    event = parse_event("value", select_fields(schema, fields), numbers_as_text=schema == schemas.CART)
    return messages.select(*[F.col(c) for c in keep], F.inline(event))
