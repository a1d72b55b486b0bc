"""JSON values as Spark VARIANT columns.

Raw records are parsed once into VARIANT (``from_json(..., 'array<variant>')``
or ``try_parse_json``); fields are then read with ``try_variant_get``, which
keeps the JSON type, so coercions can tell text from numbers and a JSON null
from an absent field.  VARIANT stores object keys sorted, so where the given
key order must survive (compact JSON text of an object) the text is taken with
``get_json_object`` or ``from_json(..., 'string')`` from the raw record text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path(*keys: str) -> str:
    """A variant path for nested keys, quoting every key ('$insert_id', '+1')."""
    parts = []
    for key in keys:
        parts.append("['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "$" + "".join(parts)


#: Goes before numbers that are kept as text; private-use characters, which no landed text holds.
NUMBER_MARK = "\uf0e1\uf0e2"
# A number with all that lies between it and the number before, strings as a whole, so that digits in them don't count.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def keep_numbers(text: Column) -> Column:
    """JSON text with every number as marked text, since Spark's JSON functions write numbers anew (``12.50`` as ``12.5``)."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


def restore_numbers(text: Column) -> Column:
    """Text taken from what ``keep_numbers`` gave, with its numbers as they were."""
    return F.regexp_replace(text, f'"?{NUMBER_MARK}([0-9.eE+-]+)"?', "$1")


def field(v: Column, *keys: str, type_: str = "variant") -> Column:
    """The value at the nested keys, as VARIANT or cast to ``type_`` (NULL if it does not fit)."""
    return F.try_variant_get(v, path(*keys), type_)


def is_null(v: Column) -> Column:
    """True for an absent value or a JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_entries(v: Column) -> Column:
    """An object as map<string, variant>; NULL for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_elements(v: Column) -> Column:
    """An array as array<variant>; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def kind(v: Column) -> Column:
    """JSON type of a value: object, array, string, number, boolean or null."""
    scalar = F.schema_of_variant(v)
    return (
        F.when(is_null(v), F.lit("null"))
        .when(is_object(v), F.lit("object"))
        .when(as_elements(v).isNotNull(), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
