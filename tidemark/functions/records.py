"""JSON records typed by a declared nested schema.

``typed`` turns a schema into one nested Column expression that coerces a
value to it, and another that names the first place where it can't: the path
of the field and the reason.  A record is taken whole or set aside whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import coerce as C
from tidemark.functions import json as J


def _first(problems: list[Column]) -> Column:
    return F.coalesce(*problems, F.lit(None).cast("string"))


def _long(v: Column) -> Column:
    return F.when(J.kind(v) == "boolean", F.try_variant_get(v, "$", "boolean").cast("bigint")).otherwise(C.long_value(v))


def _boolean(v: Column) -> Column:
    """False for 0, empty lists and objects and the words for it; any other value is true."""
    kind, text = J.kind(v), F.lower(F.try_variant_get(v, "$", "string"))
    return (F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(kind == "number", F.try_variant_get(v, "$", "double") != 0)
            .when(kind == "string", ~text.isin(C.FALSE_WORDS))
            .when(kind == "array", F.size(J.as_elements(v)) > 0)
            .when(kind == "object", F.size(J.as_entries(v)) > 0))


def typed(v: Column, kind: T.DataType, path: str = "") -> tuple[Column, Column]:
    """A JSON value as ``kind``, and what keeps it from being so as ``path: reason`` (NULL if nothing does).

    Absent and null values are NULL.  Fields that a struct doesn't declare are
    dropped, declared ones that aren't nullable must be there, and an empty
    object is no struct.  A value that isn't a list is a list of one.
    """
    there, where = ~J.is_null(v), path or "record"
    if isinstance(kind, T.StructType):
        parts = {f.name: typed(J.field(v, f.name), f.dataType, f"{path}.{f.name}".lstrip(".")) for f in kind}
        missing = [F.when(J.is_null(J.field(v, f.name)), F.lit(f"{path}.{f.name}: missing".lstrip("."))) for f in kind if not f.nullable]
        problem = (F.when(~J.is_object(v), F.lit(f"{where}: not an object")).when(F.size(J.as_entries(v)) == 0, F.lit(f"{where}: empty object"))
                   .otherwise(_first([*missing, *(p for _, p in parts.values())])))
        value = F.struct(*(part.alias(name) for name, (part, _) in parts.items()))
    elif isinstance(kind, T.ArrayType):
        elements = F.when(J.kind(v) == "array", J.as_elements(v)).otherwise(F.array(v))
        problem = F.get(F.array_compact(F.transform(elements, lambda x: typed(x, kind.elementType, f"{path}[]")[1])), F.lit(0))
        value = F.transform(elements, lambda x: typed(x, kind.elementType, f"{path}[]")[0])
    elif isinstance(kind, T.MapType):
        problem = F.when(~J.is_object(v), F.lit(f"{where}: not an object"))
        value = F.transform_values(J.as_entries(v), lambda _, x: typed(x, kind.valueType)[0])
    elif isinstance(kind, T.LongType):
        value = _long(v)
        problem = F.when(value.isNull(), F.lit(f"{where}: not a number"))
    elif isinstance(kind, (T.BooleanType, T.StringType)):
        value, problem = (_boolean(v) if isinstance(kind, T.BooleanType) else C.text_value(v)), F.lit(None).cast("string")
    else:
        raise ValueError(f"{where}: no coercion to {kind.simpleString()}")
    return F.when(there, value), F.when(there, problem)


def typed_record(v: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Like ``typed``, for a whole record: null is no record."""
    value, problem = typed(v, schema)
    return value, F.when(J.is_null(v), F.lit("record: not an object")).otherwise(problem)
