"""CRM tables: records from search results, archived records, and the property catalog.

``crm_changes`` holds record versions keyed by (object_type, id) and
sequenced by ``updated_at``; ``crm_archive`` holds archived records, which are
deletes sequenced by ``archived_at``.  Property values arrive as text in a
string map and are typed at run time from ``crm_properties``, the way the CRM
connector builds its schema from the property catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.connectors import objects as O
from tidemark.functions import coerce as C
from tidemark.functions.maps import comparable
from tidemark.functions.times import utc_date, utc_literal
from tidemark.operators import changes as K
from tidemark.operators import reshape as P
from tidemark.plans.publish import write_keyed, write_table
from tidemark.session import fresh_folder
from tidemark.sqlcheck import zoned_ts
from tidemark.tables import read_table

KEYS = ["object_type", "id"]
# Association types given their own id-list column.
ASSOCIATION_TYPES = ["companies", "contacts", "deals"]
# Catalog property types with a Spark type of their own; every other type is text.
PROPERTY_TYPES = {"bool": "boolean", "number": "bigint"}
# A number that typing as a whole number doesn't change.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
# Above this many catalog rows per object type the catalog is not a schema.
MAX_CATALOG_PROPERTIES = 10_000


def changes(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """CRM record versions with ``updated_at`` and ``created_at`` as instants."""
    df = read_table(spark, root, "crm_changes")
    return typed_changes(df.select(*columns) if columns else df)


def typed_changes(df: DataFrame) -> DataFrame:
    """CRM record versions as landed, their times as instants."""
    typed = {c: C.zoned_iso_to_timestamp(F.col(c)) for c in ("updated_at", "created_at") if c in df.columns}
    return df.withColumns(typed)


def archives(spark: SparkSession, root: str) -> DataFrame:
    """Archived records as deletes, ``archived_at`` as an instant."""
    return typed_archives(read_table(spark, root, "crm_archive"))


def typed_archives(df: DataFrame) -> DataFrame:
    """Archived records as landed: keys and ``archived_at`` as an instant."""
    return df.select("object_type", "id", "archived_at").withColumn("archived_at", C.zoned_iso_to_timestamp(F.col("archived_at")))


def current_records(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """SCD type 1 with deletes: the greatest sequence per key, a delete winning a tie."""
    return K.current_state(upserts, KEYS, "updated_at", ["fetched_at"],
                           deletes=deletes, delete_seq="archived_at")


def crm_current_state(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Current CRM records after applying the change feed and the archive (delete) feed to what ``destination`` holds."""
    upserts = changes(spark, root, ["object_type", "id", "created_at", "updated_at", "properties", "fetched_at"])
    feed = K.unify_changes(upserts, archives(spark, root), KEYS, "updated_at", "archived_at")
    # Landed as a keyed table that stores tombstones, so later runs cannot revive deleted keys.
    state = write_keyed(spark, feed, "crm_records", KEYS, ["updated_at", K.DELETE_FLAG, "fetched_at"],
                        deleted=K.DELETE_FLAG, destination=destination)
    return state.select("object_type", "id", "created_at", "updated_at", "properties")


def crm_landing_runs(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """What each daily run merged, per object type: rows read, and records inserted, updated, deleted and live after it.

    A run takes the rows of both feeds that were fetched on one UTC day.  Every
    key is first reduced to one winner a day; the winner so far, over the days,
    is then its state after each run.  The final state, with tombstones, and the
    arrival offset of each feed are written beside the report.
    """
    kinds = {"changes": ("crm_changes", "updated_at"), "deletes": ("crm_archive", "archived_at")}
    rows = None
    for feed, (table, cursor) in kinds.items():
        part = read_table(spark, root, table).select(
            *KEYS, C.zoned_iso_to_timestamp(F.col(cursor)).alias("sequence"), F.lit(feed == "deletes").alias("gone"), "fetched_at")
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("run_day", utc_date(F.col("fetched_at")))
    daily = rows.groupBy("run_day", *KEYS).agg(
        F.max(F.struct("sequence", "gone")).alias("won"), F.count_if(~F.col("gone")).alias("changes_read"), F.count_if("gone").alias("deletes_read"))
    so_far = Window.partitionBy(*KEYS).orderBy("run_day")
    runs = daily.withColumn("after", F.max("won").over(so_far.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "before", F.max("won").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    path = destination or fresh_folder(spark, "tables/crm_runs")
    runs.write.parquet(f"{path}/winners")
    runs = spark.read.schema(runs.schema).parquet(f"{path}/winners")
    runs.groupBy(*KEYS).agg(F.max("after").alias("state")).select(*KEYS, "state.*").write.parquet(f"{path}/state")
    rows.groupBy("gone").agg(F.max("fetched_at").alias("next_offset")).write.parquet(f"{path}/offsets")
    was, lives = (F.coalesce(~F.col(x)["gone"], F.lit(False)) for x in ("before", "after"))
    grew = F.col("after.sequence").isNotNull() & (F.col("before.sequence").isNull() | (F.col("after.sequence") > F.col("before.sequence")))
    report = runs.groupBy("run_day", "object_type").agg(
        F.sum("changes_read").alias("changes_read"), F.sum("deletes_read").alias("deletes_read"), F.count_if(~was & lives).alias("inserted"),
        F.count_if(was & lives & grew).alias("updated"), F.count_if(was & ~lives).alias("deleted"))
    days = Window.partitionBy("object_type").orderBy("run_day")
    return report.withColumn("live_records", F.sum(F.col("inserted") - F.col("deleted")).over(days))


def crm_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history (SCD type 2) of CRM records; an archive closes the open version."""
    upserts = changes(spark, root, ["object_type", "id", "updated_at", "properties", "fetched_at"])
    hist = K.history(upserts, KEYS, "updated_at", ["fetched_at"],
                     deletes=archives(spark, root), delete_seq="archived_at")
    return write_table(spark, hist.select("object_type", "id", "valid_from", "valid_to", "is_current", "properties"),
                       "crm_history")


def _searched(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    found = O.typed_objects(spark, root, "hubspot", tables, """
        id string NOT NULL, createdAt string, updatedAt string, archived boolean, properties map<string,string>""")
    return found.select(F.col("table_name").alias("object_type"), "id", C.iso_to_timestamp(F.col("createdAt")).alias("created_at"),
                        C.iso_to_timestamp(F.col("updatedAt")).alias("updated_at"), "archived", "properties")


def hubspot_other_objects(spark: SparkSession, root: str) -> DataFrame:
    """Current activities, deal splits and custom objects of the CRM, found by search."""
    return write_table(spark, _searched(spark, root, ["calls", "emails", "meetings", "tasks", "notes", "deal_split", "p_field_visits"]), "crm_objects")


def hubspot_deal_splits(spark: SparkSession, root: str) -> DataFrame:
    """Current deal splits; the greatest update time is stored as the next cursor."""
    splits = write_table(spark, _searched(spark, root, ["deal_split"]).drop("object_type"), "deal_splits")
    write_table(spark, splits.agg(F.max("updated_at").alias("next_cursor")), "deal_splits_cursor")
    return splits


def crm_tombstones(spark: SparkSession, root: str, since: str = "2025-03-10T00:00:00Z") -> DataFrame:
    """Archived records strictly after ``since`` as delete markers for the merge."""
    archived = archives(spark, root)
    return P.archive_to_tombstones(archived, KEYS, F.col("archived_at"), utc_literal(since))


def property_types(catalog: DataFrame) -> DataFrame:
    """Spark type of every live catalog property: bool → boolean, number → bigint, else string."""
    live = catalog.where(~F.coalesce(F.col("archived"), F.lit(False)))
    kind = F.lower(F.col("type"))
    spark_type = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in PROPERTY_TYPES.items()], F.lit("string"))
    return live.select("object_type", "name", spark_type.alias("spark_type")).dropDuplicates(["object_type", "name"])


def crm_property_types(spark: SparkSession, root: str) -> DataFrame:
    """The typed schema of every CRM object type, from its property catalog."""
    return property_types(read_table(spark, root, "crm_properties"))


def typed_property(props: Column, name: str, spark_type: str) -> Column:
    value = F.try_element_at(props, F.lit(name))
    if spark_type == "boolean":
        return C.text_to_boolean(value)
    if spark_type == "bigint":
        return C.text_to_long(value)
    return value


def catalog_schema(catalog: DataFrame, object_type: str) -> list[tuple[str, str]]:
    """(name, Spark type) of an object type's live properties, in catalog order.

    The schema must be known when the plan is built, so this small catalog is
    read on the driver; its size is checked.
    """
    ordered = catalog.withColumn("_pos", F.monotonically_increasing_id())
    first = ordered.where(F.col("object_type") == object_type).groupBy("name").agg(F.min("_pos").alias("_pos"))
    types = property_types(catalog.where(F.col("object_type") == object_type))
    rows = (types.join(first, "name").orderBy("_pos").select("name", "spark_type")
            .limit(MAX_CATALOG_PROPERTIES + 1).collect())
    if len(rows) > MAX_CATALOG_PROPERTIES:
        raise ValueError(f"{object_type} has more than {MAX_CATALOG_PROPERTIES} catalog properties")
    return [(r["name"], r["spark_type"]) for r in rows]


def typed_records(records: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """One column per catalog property, typed; undeclared map keys are dropped."""
    cols = [typed_property(F.col("properties"), name, t).alias(name) for name, t in schema]
    return records.select("id", "updated_at", *cols)


def crm_contacts_typed(spark: SparkSession, root: str) -> DataFrame:
    """Contact records typed by the property catalog, as the connector types them at run time."""
    schema = catalog_schema(read_table(spark, root, "crm_properties"), "contacts")
    contacts = read_table(spark, root, "crm_changes").where(F.col("object_type") == "contacts")
    return typed_records(contacts, schema)


def association_lists(df: DataFrame, types: list[str] = ASSOCIATION_TYPES) -> DataFrame:
    parsed = df.withColumn("_assoc", F.try_parse_json("associations"))
    return parsed.withColumns({t: P.association_ids(F.col("_assoc"), t) for t in types}).drop("_assoc")


def crm_association_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each CRM change with its associated company, contact and deal ids as plain id lists."""
    df = read_table(spark, root, "crm_changes").select("object_type", "id", "updated_at", "associations")
    return association_lists(df).drop("associations")


def company_contact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current contacts associated with each company, after changes and deletes."""
    upserts = changes(spark, root, ["object_type", "id", "updated_at", "associations", "fetched_at"]) \
        .where(F.col("object_type") == "contacts")
    deletes = archives(spark, root).where(F.col("object_type") == "contacts")
    current = current_records(upserts, deletes)
    links = association_lists(current.select("id", "associations"), ["companies"])
    pairs = links.select(F.col("id").alias("contact_id"), F.explode("companies").alias("company_id"))
    pairs = pairs.where(F.col("company_id") != "")
    return pairs.groupBy("company_id").agg(F.count_distinct("contact_id").alias("contacts"))


def crm_property_drift(spark: SparkSession, root: str) -> DataFrame:
    """The properties that records carry beside those the catalog declares, with how often and when each was seen.

    ``lossy_values`` counts the values of declared numbers that aren't whole,
    which typed landing cuts.
    """
    rows = read_table(spark, root, "crm_changes")
    # Maps can't be compared, so repeated rows are dropped with their entries in order.
    once = rows.select(*(comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in rows.schema.fields)).distinct()
    carried = once.select("object_type", C.zoned_iso_to_timestamp(F.col("updated_at")).alias("at"), F.inline("properties"))
    seen = carried.groupBy("object_type", F.col("key").alias("property")).agg(
        F.count("*").alias("record_versions"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~F.col("value").rlike(WHOLE_NUMBER)).alias("fractions"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    declared = read_table(spark, root, "crm_properties").where("not coalesce(archived, false)").groupBy(
        "object_type", F.col("name").alias("property")).agg(F.bool_or(F.lower("type") == "number").alias("number"))
    status = (F.when(F.col("number").isNull(), "undeclared").when(F.col("record_versions").isNull(), "unused").otherwise("declared"))
    lossy = F.when(F.col("number"), F.col("fractions"))
    return seen.join(declared, ["object_type", "property"], "full").select(
        "object_type", "property", status.alias("status"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in (
            ("record_versions", F.col("record_versions")), ("null_values", F.col("null_values")), ("lossy_values", lossy))), "first_seen", "last_seen")


def deal_stages_daily(spark: SparkSession, root: str, first: str = "2025-03-01", last: str = "2025-03-31") -> DataFrame:
    """Number and value of the live deals in every stage and currency at the end of each day from ``first`` to ``last``."""
    named = ["dealstage", "amount", "deal_currency_code"]
    deals = changes(spark, root, ["object_type", "id", "updated_at", "fetched_at", "properties"]).where("object_type = 'deals'").select(
        "id", F.col("updated_at").alias("at"), F.lit(False).alias("deleted"), "fetched_at", *(F.try_element_at("properties", F.lit(c)).alias(c) for c in named))
    gone = archives(spark, root).where("object_type = 'deals'").select("id", F.col("archived_at").alias("at"), F.lit(True).alias("deleted"))
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    versions = deals.unionByName(gone, allowMissingColumns=True).withColumn("day", F.greatest(utc_date(F.col("at")), start)).where(F.col("at").isNotNull() & (F.col("day") <= end))
    # The last version of a day holds until the day of the next one, so a deal has one row a day at most.
    closing = K.latest_per_key(versions, ["id", "day"], ["at", "deleted", "fetched_at", *named], ["deleted", *named])
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("id").orderBy("day")), 1), end)
    days = closing.withColumn("until", until).where("not deleted").select(
        F.explode(F.sequence("day", "until")).alias("day"), F.coalesce("dealstage", F.lit("")).alias("stage"),
        F.coalesce("deal_currency_code", F.lit("")).alias("currency"), F.coalesce(C.text_to_double(F.col("amount")), F.lit(0.0)).alias("amount"))
    return days.groupBy("day", "stage", "currency").agg(F.count("*").alias("deals"), F.sum("amount").alias("amount"))


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_CHANGES = f"""
SELECT object_type, id, {zoned_ts("updated_at")} AS seq, false AS is_delete, fetched_at,
       {zoned_ts("created_at")} AS created_at, {zoned_ts("updated_at")} AS updated_at, properties, associations
FROM crm_changes
UNION ALL
SELECT object_type, id, {zoned_ts("archived_at")} AS seq, true, NULL, NULL, NULL, NULL, NULL FROM crm_archive
"""

CRM_CURRENT_SQL = f"""
WITH c AS ({_CHANGES}),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY object_type, id
      ORDER BY seq DESC NULLS LAST, is_delete DESC, fetched_at DESC NULLS LAST) = 1)
SELECT object_type, id, created_at, updated_at, properties FROM w
WHERE NOT is_delete
"""

CRM_HISTORY_SQL = f"""
WITH c AS ({_CHANGES}),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY object_type, id, seq
      ORDER BY is_delete DESC, fetched_at DESC NULLS LAST) = 1),
l AS (SELECT *, lead(seq) OVER (PARTITION BY object_type, id ORDER BY seq ASC NULLS FIRST) AS nxt FROM k)
SELECT object_type, id, seq AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current, properties
FROM l WHERE NOT is_delete
"""

CRM_TOMBSTONES_SQL = f"""
SELECT DISTINCT object_type, id, {zoned_ts("archived_at")} AS sequence, true AS is_delete
FROM crm_archive WHERE {zoned_ts("archived_at")} > TIMESTAMPTZ '2025-03-10 00:00:00+00'
"""

PROPERTY_TYPES_SQL = """
SELECT DISTINCT object_type, name,
       CASE lower(type) WHEN 'bool' THEN 'boolean' WHEN 'number' THEN 'bigint' ELSE 'string' END AS spark_type
FROM crm_properties WHERE NOT coalesce(archived, false)
"""

_ASSOC_IDS = """coalesce(CASE
  WHEN json_type(json_extract(associations, '$.{t}')) = 'OBJECT'
    THEN list_transform(CAST(json_extract(associations, '$.{t}.results') AS JSON[]),
         lambda e: coalesce(CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id')
                            ELSE json_extract_string(e, '$') END, ''))
  WHEN json_type(json_extract(associations, '$.{t}')) = 'ARRAY'
    THEN list_transform(CAST(json_extract(associations, '$.{t}') AS JSON[]),
         lambda e: coalesce(CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id')
                            ELSE json_extract_string(e, '$') END, ''))
  END, CAST([] AS VARCHAR[]))"""

ASSOCIATION_IDS_SQL = f"""
SELECT object_type, id, updated_at,
       {_ASSOC_IDS.format(t="companies")} AS companies,
       {_ASSOC_IDS.format(t="contacts")} AS contacts,
       {_ASSOC_IDS.format(t="deals")} AS deals
FROM (SELECT object_type, id, updated_at,
             CASE WHEN json_valid(associations) THEN associations END AS associations FROM crm_changes)
"""

COMPANY_CONTACTS_SQL = f"""
WITH c AS (SELECT * FROM ({_CHANGES}) WHERE object_type = 'contacts'),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY object_type, id
      ORDER BY seq DESC NULLS LAST, is_delete DESC, fetched_at DESC NULLS LAST) = 1),
cur AS (SELECT id, CASE WHEN json_valid(associations) THEN associations END AS associations
        FROM w WHERE NOT is_delete),
pairs AS (SELECT id, unnest({_ASSOC_IDS.format(t="companies")}) AS company_id FROM cur)
SELECT company_id, count(DISTINCT id) AS contacts FROM pairs WHERE company_id <> '' GROUP BY company_id
"""

_NUMERIC = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _bool_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN lower({v}) IN ('true','t','yes','y','1') THEN true "
            f"WHEN lower({v}) IN ('false','f','no','n','0','') THEN false ELSE true END")


def _long_sql(v: str) -> str:
    return (f"CASE WHEN regexp_matches({v}, {_NUMERIC}) "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({v}) AS DECIMAL(38,18))) AS BIGINT) END")


CONTACTS_TYPED_SQL = f"""
SELECT id, updated_at, properties['email'] AS email, properties['firstname'] AS firstname,
       properties['lastname'] AS lastname, properties['lifecyclestage'] AS lifecyclestage,
       {_long_sql("properties['hs_lead_score']")} AS hs_lead_score,
       {_long_sql("properties['num_visits']")} AS num_visits,
       {_bool_sql("properties['is_subscribed']")} AS is_subscribed,
       properties['lastmodifieddate'] AS lastmodifieddate, properties['birth_date'] AS birth_date,
       properties['phone'] AS phone, properties['hs_prefs'] AS hs_prefs, properties['city'] AS city
FROM crm_changes WHERE object_type = 'contacts'
"""

PROPERTY_DRIFT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM crm_changes),
e AS (SELECT object_type, {zoned_ts("updated_at")} AS moment, unnest(map_entries(properties)) AS e FROM c),
d AS (SELECT DISTINCT object_type, name AS property, lower(type) = 'number' AS number FROM crm_properties WHERE NOT coalesce(archived, false)),
s AS (SELECT object_type, e.key AS property, count(*) AS n, count(*) FILTER (WHERE e.value IS NULL) AS nulls,
    count(*) FILTER (WHERE NOT regexp_full_match(e.value, '[+-]?[0-9]+(\\.0*)?')) AS fractions, min(moment) AS first_seen, max(moment) AS last_seen
    FROM e GROUP BY ALL)
SELECT object_type, property, CASE WHEN number IS NULL THEN 'undeclared' WHEN n IS NULL THEN 'unused' ELSE 'declared' END AS status,
       coalesce(n, 0) AS record_versions, coalesce(nulls, 0) AS null_values,
       CASE WHEN number THEN coalesce(fractions, 0) ELSE 0 END AS lossy_values, first_seen, last_seen
FROM s FULL JOIN d USING (object_type, property)
"""

DEAL_STAGES_SQL = f"""
WITH v AS (SELECT id, {zoned_ts("updated_at")} AS moment, 0 AS deleted, fetched_at, properties['dealstage'] AS stage, properties['amount'] AS amount,
        properties['deal_currency_code'] AS currency FROM crm_changes WHERE object_type = 'deals'
    UNION ALL SELECT id, {zoned_ts("archived_at")}, 1, fetched_at, NULL, NULL, NULL FROM crm_archive WHERE object_type = 'deals'),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT day, v.* FROM days JOIN v ON v.moment < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY moment DESC, deleted DESC, fetched_at DESC, stage DESC NULLS LAST,
        amount DESC NULLS LAST, currency DESC NULLS LAST) = 1)
SELECT day, coalesce(stage, '') AS stage, coalesce(currency, '') AS currency, count(*) AS deals, sum(coalesce(TRY_CAST(amount AS DOUBLE), 0)) AS amount
FROM s WHERE deleted = 0 GROUP BY ALL
"""
