"""Incremental gate: compare each listing's newest payload with the last load state.

A listing whose payload hash and parser version both match its stored record is
unchanged and only gets a new last-seen time; everything else is parsed again.
The gate is one shuffle-join on (source, source_event_id) between the newest
payloads (already reduced to one row per listing) and the stored records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.sources.bronze import content_hash, has_body, newest_payloads
from racefold.sources.tables import read, rewritten

# Current parser version of each source; sources not named use DEFAULT_PARSE_VERSION.
PARSE_VERSIONS = {"dumpfeed": 3}
DEFAULT_PARSE_VERSION = 1

NEW, CHANGED, REPARSE, UNCHANGED = "new", "changed", "reparse", "unchanged"


def parse_version_of(source: Column, versions: Mapping[str, int] | None = None) -> Column:
    versions = PARSE_VERSIONS if versions is None else versions
    expr = F.lit(DEFAULT_PARSE_VERSION)
    for name, v in versions.items():
        expr = F.when(source == name, F.lit(v)).otherwise(expr)
    return expr.cast("int")


def incoming_payloads(raw: DataFrame, versions=None) -> DataFrame:
    """Newest non-empty payload per listing with its hash and the current parser version."""
    newest = newest_payloads(raw)
    return newest.select(
        "source", "source_event_id", "fetched_at", "body", "source_url",
        content_hash(F.col("body")).alias("raw_hash"),
        parse_version_of(F.col("source"), versions).alias("current_version"))


def _state(records: DataFrame) -> DataFrame:
    """Stored load state per listing; a listing stored twice uses its latest record."""
    hashed = records.filter(F.col("raw_hash").isNotNull())
    pick = F.max_by(F.struct("raw_hash", "parse_version"), F.col("record_id")).alias("s")
    return (hashed.groupBy("source", "source_event_id").agg(pick)
            .select("source", "source_event_id", F.col("s.raw_hash").alias("state_hash"),
                    F.col("s.parse_version").alias("state_version")))


def gate(raw: DataFrame, records: DataFrame, versions=None, full: bool = False) -> DataFrame:
    """Label each listing's newest payload new, changed, reparse or unchanged."""
    inc = incoming_payloads(raw, versions)
    joined = inc.join(_state(records), ["source", "source_event_id"], "left")
    label = (F.when(F.col("state_hash").isNull(), F.lit(NEW))
             .when(F.col("state_hash") != F.col("raw_hash"), F.lit(CHANGED))
             .when(~F.col("state_version").eqNullSafe(F.col("current_version")), F.lit(REPARSE))
             .otherwise(F.lit(UNCHANGED)))
    if full:
        label = F.lit(NEW)
    return joined.withColumn("gate", label)


def gate_job(spark: SparkSession, base: str, versions=None, full: bool = False) -> DataFrame:
    """Each listing's newest payload labelled new, changed, reparse or unchanged against the stored records."""
    g = gate(read(spark, base, "raw_payload"), read(spark, base, "source_record"), versions, full)
    return g.select("source", "source_event_id", "fetched_at", "raw_hash", "gate")


_SQL_INCOMING = """
inc AS (
  SELECT source, source_event_id, fetched_at, body, source_url, sha256(body) AS raw_hash,
         CASE WHEN source = 'dumpfeed' THEN 3 ELSE 1 END AS current_version
  FROM (SELECT *, row_number() OVER (PARTITION BY source, source_event_id
                                     ORDER BY fetched_at DESC, body DESC, source_url DESC NULLS LAST,
                                              content_type DESC NULLS LAST) AS rn
        FROM raw_payload WHERE body IS NOT NULL AND length(body) > 0) WHERE rn = 1),
st AS (
  SELECT source, source_event_id, raw_hash AS state_hash, parse_version AS state_version
  FROM (SELECT *, row_number() OVER (PARTITION BY source, source_event_id
                                     ORDER BY record_id DESC) AS rn
        FROM source_record WHERE raw_hash IS NOT NULL) WHERE rn = 1),
g AS (
  SELECT inc.*, st.state_hash, st.state_version,
         CASE WHEN st.state_hash IS NULL THEN 'new'
              WHEN st.state_hash <> inc.raw_hash THEN 'changed'
              WHEN st.state_version IS DISTINCT FROM inc.current_version THEN 'reparse'
              ELSE 'unchanged' END AS gate
  FROM inc LEFT JOIN st USING (source, source_event_id))
"""

INCREMENTAL_GATE_SQL = f"""
WITH {_SQL_INCOMING}
SELECT source, source_event_id, fetched_at, raw_hash, gate FROM g
"""


def load_report(raw: DataFrame, records: DataFrame, versions=None) -> DataFrame:
    """Per-source counts of gate labels, plus empty bodies seen."""
    g = gate(raw, records, versions)
    counts = g.groupBy("source").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("gate") != UNCHANGED).alias("to_process"),
        F.count_if(F.col("gate") == UNCHANGED).alias("unchanged"))
    empties = (raw.filter(~has_body()).groupBy("source")
               .agg(F.count(F.lit(1)).alias("empty_bodies")))
    return (counts.join(empties, "source", "left")
            .select("source", "payloads", "to_process", "unchanged",
                    F.coalesce("empty_bodies", F.lit(0)).cast("bigint").alias("empty_bodies")))


def load_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Run report of one load: how many listings each source sends to parsing."""
    return load_report(read(spark, base, "raw_payload"), read(spark, base, "source_record"))


def dry_run_listing(raw: DataFrame, records: DataFrame, versions=None) -> DataFrame:
    """Ids a load would process, with their label, without touching any table."""
    return (gate(raw, records, versions).filter(F.col("gate") != UNCHANGED)
            .select("source", "source_event_id", "gate"))


LOAD_REPORT_SQL = f"""
WITH {_SQL_INCOMING},
c AS (SELECT source, count(*) AS payloads,
             count(*) FILTER (WHERE gate <> 'unchanged') AS to_process,
             count(*) FILTER (WHERE gate = 'unchanged') AS unchanged FROM g GROUP BY source),
e AS (SELECT source, count(*) AS empty_bodies FROM raw_payload
      WHERE body IS NULL OR length(body) = 0 GROUP BY source)
SELECT c.source, c.payloads, c.to_process, c.unchanged, coalesce(e.empty_bodies, 0) AS empty_bodies
FROM c LEFT JOIN e USING (source)
"""


def touch_unchanged(raw: DataFrame, records: DataFrame, versions=None) -> DataFrame:
    """Source records with last_seen_at advanced where the newest payload is unchanged."""
    inc = incoming_payloads(raw, versions).select(
        "source", "source_event_id", F.col("raw_hash").alias("in_hash"),
        "current_version", F.col("fetched_at").alias("in_fetched"))
    j = records.join(inc, ["source", "source_event_id"], "left")
    same = (F.col("raw_hash").isNotNull() & (F.col("raw_hash") == F.col("in_hash"))
            & (F.col("parse_version") == F.col("current_version")))
    touched = F.when(same, F.greatest(F.col("last_seen_at"), F.col("in_fetched"))).otherwise(
        F.col("last_seen_at"))
    return j.select(*[touched.alias(c) if c == "last_seen_at" else F.col(c) for c in records.columns])


def touch_unchanged_job(spark: SparkSession, base: str) -> DataFrame:
    """Source records with last_seen_at advanced where the listing's newest payload is unchanged."""
    t = rewritten(touch_unchanged(read(spark, base, "raw_payload"), read(spark, base, "source_record")), "source_record")
    return t.select("record_id", "source", "source_event_id", "raw_hash", "parse_version",
                    "first_seen_at", "last_seen_at")


TOUCH_UNCHANGED_RECORDS_SQL = f"""
WITH {_SQL_INCOMING}
SELECT r.record_id, r.source, r.source_event_id, r.raw_hash, r.parse_version, r.first_seen_at,
       CASE WHEN r.raw_hash IS NOT NULL AND r.raw_hash = inc.raw_hash
                 AND r.parse_version = inc.current_version
            THEN greatest(r.last_seen_at, inc.fetched_at) ELSE r.last_seen_at END AS last_seen_at
FROM source_record r LEFT JOIN inc USING (source, source_event_id)
"""


def upsert_source_records(raw: DataFrame, records: DataFrame, versions=None) -> DataFrame:
    """Source records after taking each listing's newest payload as loaded.

    Matched rows get the payload's url, hash, version and last-seen time and keep
    first_seen_at and event_id; listings seen for the first time are added.
    """
    inc = incoming_payloads(raw, versions).select(
        "source", "source_event_id", F.col("source_url").alias("in_url"),
        F.col("raw_hash").alias("in_hash"), F.col("current_version").alias("in_version"),
        F.col("fetched_at").alias("in_fetched"))
    j = records.join(inc, ["source", "source_event_id"], "full_outer")
    hit = F.col("in_hash").isNotNull()
    return j.select(
        "source", "source_event_id",
        F.col("record_id"),
        F.when(hit & F.col("record_id").isNull(), F.lit(None).cast("bigint"))
         .otherwise(F.col("event_id")).alias("event_id"),
        F.when(hit, F.col("in_url")).otherwise(F.col("source_url")).alias("source_url"),
        F.when(hit, F.col("in_hash")).otherwise(F.col("raw_hash")).alias("raw_hash"),
        F.when(hit, F.col("in_version")).otherwise(F.col("parse_version")).alias("parse_version"),
        F.when(F.col("record_id").isNull(), F.col("in_fetched"))
         .otherwise(F.col("first_seen_at")).alias("first_seen_at"),
        F.when(hit, F.col("in_fetched")).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
        F.col("price"),
    )


def upsert_source_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Source records upserted from each listing's newest payload, first_seen_at kept."""
    u = rewritten(upsert_source_records(read(spark, base, "raw_payload"), read(spark, base, "source_record")), "source_record")
    return u.select("source", "source_event_id", "event_id", "source_url", "raw_hash",
                    "parse_version", "first_seen_at", "last_seen_at")


SOURCE_RECORD_UPSERT_SQL = f"""
WITH {_SQL_INCOMING}
SELECT coalesce(r.source, inc.source) AS source,
       coalesce(r.source_event_id, inc.source_event_id) AS source_event_id,
       r.event_id,
       CASE WHEN inc.raw_hash IS NOT NULL THEN inc.source_url ELSE r.source_url END AS source_url,
       CASE WHEN inc.raw_hash IS NOT NULL THEN inc.raw_hash ELSE r.raw_hash END AS raw_hash,
       CASE WHEN inc.raw_hash IS NOT NULL THEN inc.current_version ELSE r.parse_version END
         AS parse_version,
       CASE WHEN r.record_id IS NULL THEN inc.fetched_at ELSE r.first_seen_at END AS first_seen_at,
       CASE WHEN inc.raw_hash IS NOT NULL THEN inc.fetched_at ELSE r.last_seen_at END AS last_seen_at
FROM source_record r FULL OUTER JOIN inc
  ON r.source = inc.source AND r.source_event_id = inc.source_event_id
"""
