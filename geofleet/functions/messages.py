"""Expressions over position messages and result messages.

A position message is UTF-8 JSON on the positions topic. It is parsed against a
fixed schema by exact field names; a value that is null, not JSON or not a JSON
object yields null fields and is flagged, never dropped silently.

A result message is a JSON array with one element per fence. Only values that
are JSON arrays are read as results; anything else decodes to no events.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofleet import schemas

_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_PARSE_OPTIONS = _STRICT | {"columnNameOfCorruptRecord": schemas.CORRUPT_FIELD}
#: Epoch seconds of the years 1 to 9999, which every client can read as a timestamp.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799
_RESULT_ARRAY = T.ArrayType(schemas.RESULT_ELEMENT_READ)


def value_text(value: Column) -> Column:
    """Topic record bytes as UTF-8 text."""
    return value.cast("string")


def parse_position(text: Column) -> Column:
    """Parse message text into the position schema; a field of another type is null.

    Whether the text is a message at all is told by ``is_json_object``.
    """
    return F.from_json(text, schemas.POSITION_MESSAGE_WITH_CORRUPT, _PARSE_OPTIONS)


def _is_whole_value(text: Column) -> Column:
    """True when the text is one complete JSON value in valid UTF-8, with nothing after it."""
    schema = "v struct<_:string>, corrupt string"
    boxed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), schema, _STRICT | {"columnNameOfCorruptRecord": "corrupt"})
    return F.is_valid_utf8(text) & boxed["corrupt"].isNull()


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, whatever fields it has; false for null."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_:string>>", _STRICT)
    one = F.transform(listed, lambda e: e.isNotNull()) == F.array(F.lit(True))
    return F.coalesce(F.startswith(_trimmed(text), F.lit("{")) & one & _is_whole_value(text), F.lit(False))


def _trimmed(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n"))


def vehicle_key(vehicle_id: Column, entity_id: Column) -> Column:
    """Dashboard identity: the vehicle id unless it is null or empty, else the entity id."""
    return F.coalesce(F.nullif(vehicle_id, F.lit("")), entity_id)


def integer_text(text: Column) -> Column:
    """Text holding an integer as a long; null for anything else, "" included."""
    return text.try_cast("bigint")


def seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds))


def report_time(feed_time: Column, processing_timestamp: Column) -> Column:
    """The message time: its feed time when that is an integer within range, else the ingest time.

    "0" is the epoch; a value in milliseconds, read as seconds, is out of range.
    """
    return F.coalesce(seconds_to_time(integer_text(feed_time)), seconds_to_time(processing_timestamp))


def parse_results(text: Column) -> Column:
    """Parse a result message into an array of result elements; null unless it is an array.

    Objects are not wrapped into one-element arrays, truncated text gives
    null, and the non-standard NaN literal is accepted like in positions.
    """
    return parse_json_array(text, _RESULT_ARRAY)


def parse_json_array(text: Column, schema: T.ArrayType) -> Column:
    """Parse text as one JSON array of the given element type; null for anything else.

    An element that isn't an object is null and keeps its place.
    """
    whole = F.startswith(_trimmed(text), F.lit("[")) & _is_array_text(text)
    # Reached only when some element isn't an object. A text that looks like one is a text.
    each = F.zip_with(
        F.from_json(text, "array<string>", _STRICT),
        json_elements(text),
        lambda e, v: F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.from_json(e, schema.elementType, _STRICT)),
    )
    return F.when(whole, F.coalesce(F.from_json(text, schema, _STRICT), each))


def json_elements(text: Column) -> Column:
    """The elements of a JSON array with the type each one has in the text; a bare NaN is a number."""
    return F.from_json(text, "array<variant>", _STRICT)


def _is_array_text(text: Column) -> Column:
    """True when nothing but white space follows the array that the text begins with."""
    boxed = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")), "v array<string>, corrupt string", _STRICT | {"columnNameOfCorruptRecord": "corrupt"}
    )
    return F.is_valid_utf8(text) & boxed["corrupt"].isNull()
