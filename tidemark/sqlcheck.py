"""Shared fragments of the DuckDB queries that state what jobs return (expected results).

These queries are plain SQL over the raw tables registered as views
under their names; they are used only to check the Spark jobs.
"""

from __future__ import annotations


def zoned_ts(col: str) -> str:
    """ISO text with 'Z' or a numeric offset as TIMESTAMPTZ, else NULL."""
    return (f"CASE WHEN regexp_matches({col}, "
            r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$') "
            f"THEN TRY_CAST({col} AS TIMESTAMPTZ) END")


def iso_ts(col: str) -> str:
    """ISO text with 'T' or a space, with 'Z', an offset or no zone (UTC), as TIMESTAMPTZ."""
    shape = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$'"
    zoned = r"'(Z|[+-]\d{2}(:?\d{2})?)$'"
    return (f"CASE WHEN regexp_matches({col}, {shape}) THEN TRY_CAST("
            f"CASE WHEN regexp_matches(substr({col}, 11), {zoned}) THEN replace({col}, ' ', 'T') "
            f"ELSE replace({col}, ' ', 'T') || 'Z' END AS TIMESTAMPTZ) END")


def epoch_ts(text: str) -> str:
    """Epoch seconds given as numeric text, to TIMESTAMPTZ with microseconds."""
    return (f"CASE WHEN regexp_matches({text}, "
            r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') "
            f"THEN CAST(make_timestamp(CAST(TRY_CAST(trim({text}) AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS TIMESTAMPTZ) END")


def _str(x: str) -> str:
    return "json_extract_string(" + x + ", '$')"


NUMERIC = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def jtext(x: str) -> str:
    """A JSON value as text: strings unquoted, other values as JSON."""
    return (f"CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') "
            f"WHEN json_type({x}) = 'NULL' THEN NULL ELSE CAST({x} AS VARCHAR) END")


def jlong(x: str) -> str:
    s = f"json_extract_string({x}, '$')"
    return (f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST(trunc(TRY_CAST(CAST({x} AS VARCHAR) AS DOUBLE)) AS BIGINT) "
            f"WHEN json_type({x}) = 'VARCHAR' AND regexp_matches({s}, {NUMERIC}) "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({s}) AS DECIMAL(38,18))) AS BIGINT) END")


def text_bool(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL THEN NULL WHEN lower({s}) IN ('true','t','yes','y','1') THEN true "
            f"WHEN lower({s}) IN ('false','f','no','n','0','') THEN false ELSE true END")


def jbool(x: str) -> str:
    return (f"CASE WHEN json_type({x}) = 'BOOLEAN' THEN CAST({x} AS BOOLEAN) "
            f"WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(CAST({x} AS VARCHAR) AS DOUBLE) <> 0 "
            f"WHEN json_type({x}) = 'VARCHAR' THEN {text_bool(f'json_extract_string({x}, {chr(39)}${chr(39)})')} END")


def jts(x: str) -> str:
    s = f"json_extract_string({x}, '$')"
    return (f"CASE WHEN json_type({x}) = 'VARCHAR' THEN coalesce({iso_ts(s)}, {epoch_ts(s)}) "
            f"WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN {epoch_ts(f'CAST({x} AS VARCHAR)')} END")


def text_date(s: str) -> str:
    tries = [(r"'^\d{4}-\d{1,2}-\d{1,2}$'", "%Y-%m-%d"), (r"'^\d{1,2}/\d{1,2}/\d{4}$'", "%m/%d/%Y"),
             (r"'^\d{1,2}-\d{1,2}-\d{4}$'", "%d-%m-%Y"), (r"'^\d{4}/\d{1,2}/\d{1,2}$'", "%Y/%m/%d")]
    parts = [f"CASE WHEN regexp_matches({s}, {shape}) THEN CAST(try_strptime({s}, '{fmt}') AS DATE) END"
             for shape, fmt in tries]
    iso = (f"CASE WHEN regexp_matches({s}, " r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}'" ") "
           f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) END")
    return "coalesce(" + ", ".join(parts + [iso]) + ")"


def text_binary(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL THEN NULL "
            f"WHEN length({s}) % 4 = 0 AND regexp_matches({s}, '^[A-Za-z0-9+/]*={{0,2}}$') THEN from_base64({s}) "
            f"WHEN length({s}) % 2 = 0 AND regexp_matches({s}, '^[0-9A-Fa-f]+$') THEN unhex({s}) "
            f"ELSE encode({s}) END")


def jbinary(x: str) -> str:
    ints = f"CAST({x} AS BIGINT[])"
    return (f"CASE WHEN json_type({x}) = 'VARCHAR' THEN {text_binary(_str(x))} "
            f"WHEN json_type({x}) = 'ARRAY' AND list_bool_and(list_transform({ints}, lambda v: v BETWEEN 0 AND 255)) "
            f"THEN unhex(array_to_string(list_transform({ints}, lambda v: lpad(to_hex(v), 2, '0')), '')) END")


def page_elements(source: str, table: str, data_path: str = "$", pages: str = "landed_pages") -> str:
    """One row per element of the record array of successful pages, with its position."""
    return f"""
SELECT page_id, fetched_at, request, position, json_extract(b, '{data_path}[' || position || ']') AS r
FROM (SELECT page_id, fetched_at, request, b,
             unnest(range(CAST(coalesce(json_array_length(json_extract(b, '{data_path}')), 0) AS BIGINT))) AS position
      FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS b FROM {pages}
            WHERE source = '{source}' AND table_name = '{table}' AND status_code = 200)
      WHERE json_type(json_extract(b, '{data_path}')) = 'ARRAY')
"""


def page_records(source: str, table: str, data_path: str = "$", pages: str = "landed_pages") -> str:
    """Elements that are objects with a non-empty id."""
    id_text = jtext("json_extract(r, '$.id')")
    return (f"SELECT * FROM ({page_elements(source, table, data_path, pages)}) "
            f"WHERE json_type(r) = 'OBJECT' AND {id_text} <> ''")


def jtextmap(x: str, skip: str = "") -> str:
    """A JSON object as a text map, without the quoted keys of ``skip``."""
    entries = f"map_entries(CAST({x} AS MAP(VARCHAR, JSON)))"
    kept = f"list_filter({entries}, lambda e: e.key NOT IN ({skip}))" if skip else entries
    return (f"CASE WHEN json_type({x}) = 'OBJECT' THEN map_from_entries(list_transform({kept}, "
            f"lambda e: struct_pack(key := e.key, value := {jtext('e.value')}))) END")
