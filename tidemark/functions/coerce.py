"""Lenient coercion of loosely typed JSON values to Spark types.

Each function returns a Column expression built from Spark built-ins, so the
coercions run inside whole-stage code generation with no Python UDF.  The
``*_value`` functions take a VARIANT (a parsed JSON value) and look at its JSON
type; the ``text_to_*`` functions take text, as found in string maps and
string columns.  Anything that does not fit gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.times import utc_iso_text

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Lenient boolean words, compared case-insensitively and untrimmed.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0", ""]

# ISO date-time: date, 'T' or a space, time with optional seconds and
# fraction, then 'Z', a numeric offset, or nothing (read as UTC).
ISO_DATETIME = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)"
                r"(Z|[+-]\d{2}(:?\d{2})?)?$")
# The same, but a zone is required.
ISO_DATETIME_ZONED = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
                      r"(Z|[+-]\d{2}:?\d{2})$")

# Date layouts tried in order, as (shape, Spark pattern).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
]

BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}$"
HEX_TEXT = r"^[0-9A-Fa-f]+$"


# ---------------------------------------------------------------- text input

def text_to_long(s: Column) -> Column:
    """Numeric text to bigint, a fraction truncated toward zero, exactly.

    The text goes through decimal(38,18), never double, so no digit is lost;
    digits beyond 18 decimals are cut off, as the cast would round them.
    """
    cut = F.regexp_replace(s, r"(\.\d{18})\d+", "$1")
    return F.when(s.rlike(NUMERIC_TEXT), cut.try_cast("decimal(38,18)").try_cast("bigint"))


def text_to_double(s: Column) -> Column:
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))


def text_to_decimal(s: Column, precision: int = 18, scale: int = 2) -> Column:
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast(f"decimal({precision},{scale})"))


def text_to_boolean(s: Column) -> Column:
    low = F.lower(s)
    return (F.when(s.isNull(), F.lit(None).cast("boolean"))
            .when(low.isin(TRUE_WORDS), F.lit(True))
            .when(low.isin(FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(True)))


def epoch_seconds_to_timestamp(s: Column) -> Column:
    """Epoch seconds given as numeric text, fractions kept to microseconds."""
    micros = (s.try_cast("decimal(38,6)") * F.lit(1000000)).try_cast("bigint")
    return F.when(s.rlike(NUMERIC_TEXT), F.timestamp_micros(micros))


def iso_to_timestamp(s: Column) -> Column:
    """ISO date-time text to an instant; a missing zone means UTC.

    The zone is made explicit before the cast, so the session time zone never
    changes the result.
    """
    date = F.regexp_extract(s, ISO_DATETIME, 1)
    time = F.regexp_extract(s, ISO_DATETIME, 2)
    zone = F.regexp_extract(s, ISO_DATETIME, 5)
    text = F.concat(date, F.lit("T"), time, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(s.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def zoned_iso_to_timestamp(s: Column) -> Column:
    """ISO date-time text that carries 'Z' or an offset, else NULL."""
    return F.when(s.rlike(ISO_DATETIME_ZONED), iso_to_timestamp(s))


def text_to_timestamp(s: Column) -> Column:
    """ISO date-time text, or epoch seconds as numeric text."""
    return F.coalesce(iso_to_timestamp(s), epoch_seconds_to_timestamp(s))


def text_to_date(s: Column) -> Column:
    """The first layout of DATE_LAYOUTS that gives a valid date, else the date of an ISO date-time."""
    tries = [F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in DATE_LAYOUTS]
    iso_date = F.when(s.rlike(ISO_DATETIME), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(*tries, iso_date)


def text_to_binary(s: Column) -> Column:
    """Base64 if it is strictly base64, else even-length hex, else the UTF-8 bytes."""
    length = F.length(s)
    is_b64 = ((length % 4) == 0) & s.rlike(BASE64_TEXT)
    is_hex = ((length % 2) == 0) & s.rlike(HEX_TEXT)
    return (F.when(s.isNull(), F.lit(None).cast("binary"))
            .when(is_b64, F.try_to_binary(s, F.lit("base64")))
            .when(is_hex, F.try_to_binary(s, F.lit("hex")))
            .otherwise(F.encode(s, "UTF-8")))


# ------------------------------------------------------------- variant input

def text_value(v: Column) -> Column:
    """Any JSON value to text: strings as they are, other values as JSON.

    Object keys come out sorted (VARIANT order); use ``json_text`` where the
    given key order matters.
    """
    return F.when(~J.is_null(v), F.try_variant_get(v, "$", "string"))


def json_text(parsed: Column, raw: Column) -> Column:
    """A JSON value as text, given both its parsed form and its text out of ``json.keep_numbers``.

    Strings come unquoted, booleans as true/false, objects and arrays as
    compact JSON with keys in their given order (from ``raw``; the parsed
    form sorts keys).  Numbers keep their JSON form at every depth.
    """
    kind = J.kind(parsed)
    # Without the mark, a number in exponent form is one that Spark has written anew.
    kept = F.contains(raw, F.lit(J.NUMBER_MARK)) | ~raw.rlike("[eE]")
    return F.when(kind.isin("object", "array") | ((kind == "number") & kept), J.restore_numbers(raw)).otherwise(text_value(parsed))


def ordered_text(record: Column, record_text: Column, key: str) -> Column:
    """A top-level field of a JSON record as text (see ``json_text``)."""
    return json_text(J.field(record, key), F.get_json_object(record_text, J.path(key)))


def ordered_text_map(record: Column, record_text: Column, key: str) -> Column:
    """An object field of a JSON record as map<string,string> (see ``json_text``)."""
    entries = J.as_entries(J.field(record, key))
    raw = F.from_json(record_text, f"`{key}` map<string,string>")[key]
    return F.when(entries.isNotNull(), F.transform_values(raw, lambda k, s: json_text(F.try_element_at(entries, k), s)))


def long_value(v: Column) -> Column:
    k = J.kind(v)
    return (F.when(k == "number", F.try_variant_get(v, "$", "bigint"))
            .when(k == "string", text_to_long(F.try_variant_get(v, "$", "string"))))


def double_value(v: Column) -> Column:
    k = J.kind(v)
    return (F.when(k == "number", F.try_variant_get(v, "$", "double"))
            .when(k == "string", text_to_double(F.try_variant_get(v, "$", "string"))))


def decimal_value(v: Column, precision: int = 18, scale: int = 2) -> Column:
    k = J.kind(v)
    return F.when(k.isin("number", "string"),
                  text_to_decimal(F.try_variant_get(v, "$", "string"), precision, scale))


def boolean_value(v: Column) -> Column:
    k = J.kind(v)
    return (F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(k == "number", F.try_variant_get(v, "$", "double") != 0)
            .when(k == "string", text_to_boolean(F.try_variant_get(v, "$", "string"))))


def timestamp_value(v: Column) -> Column:
    """ISO text, or epoch seconds as a number or numeric text."""
    k = J.kind(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(k == "string", text_to_timestamp(s))
            .when(k == "number", epoch_seconds_to_timestamp(s)))


def date_value(v: Column) -> Column:
    return F.when(J.kind(v) == "string", text_to_date(F.try_variant_get(v, "$", "string")))


def binary_value(v: Column) -> Column:
    """A list of integers 0-255 gives those bytes; text goes through ``text_to_binary``."""
    k = J.kind(v)
    ints = F.try_variant_get(v, "$", "array<bigint>")
    in_range = F.forall(ints, lambda x: x.isNotNull() & (x >= 0) & (x <= 255))
    as_hex = F.array_join(F.transform(ints, lambda x: F.lpad(F.hex(x), 2, "0")), "")
    return (F.when(k == "string", text_to_binary(F.try_variant_get(v, "$", "string")))
            .when((k == "array") & in_range, F.unhex(as_hex)))


def long_map_value(v: Column) -> Column:
    """An object to map<string,bigint>; values that are not integers or numeric text are NULL."""
    return F.when(J.kind(v) == "object",
                  F.transform_values(J.as_entries(v), lambda _k, x: long_value(x)))


def struct_array_value(v: Column, fields: dict) -> Column:
    """An array of objects to array<struct>, wrapping a lone object.

    ``fields`` maps an output field name to a function of the element's value
    for that key.  Elements that are not objects become NULL.
    """
    k = J.kind(v)
    elements = (F.when(k == "array", J.as_elements(v))
                .when(k == "object", F.array(v)))

    def element(e: Column) -> Column:
        parts = [fn(J.field(e, name)).alias(name) for name, fn in fields.items()]
        return F.when(J.is_object(e), F.struct(*parts))

    return F.transform(elements, element)


def normalize_cursor(s: Column) -> tuple[Column, Column]:
    """Cursor text to (whole epoch seconds, canonical UTC ISO text).

    Unparseable or NULL text gives 0 seconds and NULL text.
    """
    ts = iso_to_timestamp(s)
    seconds = F.coalesce(F.unix_seconds(ts), F.lit(0).cast("bigint"))
    iso = F.when(seconds != 0, utc_iso_text(F.timestamp_seconds(seconds)))
    return seconds, iso
