"""Maps built from name/value pairs, and comparable forms of maps.

Spark can neither group by nor compare MAP columns.  A map is made
comparable as its entries sorted by key (``array_sort(map_entries(m))``), so
two maps with the same entries in another order become equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_pairs(pairs: Column, name: str = "name", value: str = "value") -> Column:
    """Pairs with a non-empty name and value; where a name repeats, only its last pair.

    The result is sorted by name, so equal sets give equal arrays.
    """
    usable = F.filter(pairs, lambda p: (F.coalesce(F.length(p[name]), F.lit(0)) > 0)
                      & (F.coalesce(F.length(p[value]), F.lit(0)) > 0))
    last = F.filter(
        usable,
        lambda p, i: ~F.exists(F.slice(usable, i + 2, F.greatest(F.size(usable) - i - 1, F.lit(0))),
                               lambda q: q[name] == p[name]))
    entries = F.transform(last, lambda p: F.struct(p[name].alias("key"), p[value].alias("value")))
    return F.array_sort(entries)


def pairs_to_map(pairs: Column, name: str = "name", value: str = "value") -> Column:
    """[{name, value}] to a map, skipping empty names or values, the last repeat winning."""
    return F.map_from_entries(clean_pairs(pairs, name, value))


def sorted_entries(m: Column) -> Column:
    """A map as its entries sorted by key: a comparable, groupable form."""
    return F.array_sort(F.map_entries(m))


def comparable(col: Column, dtype: T.DataType) -> Column:
    """A column recast so that equality, grouping and DISTINCT work on it.

    Maps become sorted entry arrays, recursively through structs and arrays.
    """
    if isinstance(dtype, T.MapType):
        return sorted_entries(F.transform_values(col, lambda _k, x: comparable(x, dtype.valueType))
                              if _has_map(dtype.valueType) else col)
    if isinstance(dtype, T.ArrayType):
        if _has_map(dtype.elementType):
            return F.transform(col, lambda x: comparable(x, dtype.elementType))
        return col
    if isinstance(dtype, T.StructType):
        if any(_has_map(f.dataType) for f in dtype.fields):
            return F.struct(*[comparable(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return col
    return col


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False
