"""Raw layer: land fetched payloads, read them back, pick the newest per listing.

Picking the newest payload is a ``groupBy`` with ``max(struct(fetched_at, body, ...))``:
the aggregation runs partially on every executor before the shuffle, so a listing
that holds a large share of all fetches (a hot marathon page fetched many times
a day) reduces to one row per map task and never lands whole in one task.
Ties on ``fetched_at`` go to the greatest body in code-point order, which makes
the pick independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.session import scratch_path
from racefold.sources.tables import read

LAYER_COLUMNS = ("source", "fetch_day", "source_event_id", "path_id", "source_url", "fetched_at", "content_type", "body",
                 "content_hash")
LAYER_SCHEMA = ", ".join(f"{c} {'date' if c == 'fetch_day' else 'timestamp' if c == 'fetched_at' else 'string'}"
                         for c in LAYER_COLUMNS)
DEFAULT_CONTENT_TYPE = "text/html"
LISTING = ("source", "source_event_id")


def has_body(c=None):
    body = F.col("body") if c is None else c
    return body.isNotNull() & (F.length(body) > 0)


def content_hash(body):
    """Lowercase hex SHA-256 of the UTF-8 bytes of the body."""
    return F.sha2(body.cast("binary"), 256)


# Column that marks a table of payloads with one row for each listing, its newest.
ONE_EACH = "one_each"


def newest_payloads(raw: DataFrame, sources: Iterable[str] | None = None,
                    keys: Iterable[str] = LISTING, non_empty: bool = True,
                    extra: Iterable[str] = ("source_url", "content_type")) -> DataFrame:
    """One row per key: the payload with the greatest fetched_at, then greatest body.

    Payloads with a column ``ONE_EACH`` hold only these rows already and are not compared again.
    """
    keys = list(keys)
    df = raw
    if sources is not None:
        df = df.filter(F.col("source").isin(*list(sources)))
    if non_empty:
        df = df.filter(has_body())
    extra = [c for c in extra if c not in keys]
    if ONE_EACH in raw.columns:
        return df.select(*keys, "fetched_at", "body", *extra)
    pick = F.max(F.struct("fetched_at", "body", *extra)).alias("p")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"p.{c}").alias(c) for c in ["fetched_at", "body", *extra]])


# -- landing -----------------------------------------------------------------

def raw_layer_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incoming payloads into raw-layer rows and quarantined rows.

    Raw-layer rows: one per (source, fetch day, listing), the newest of that day.
    Quarantine: rows without a listing id or without a body.
    """
    valid = (F.col("source_event_id").isNotNull() & (F.length("source_event_id") > 0)
             & has_body())
    quarantine = raw.filter(~F.coalesce(valid, F.lit(False)))
    day_rows = newest_payloads(
        raw.filter(valid).withColumn("fetch_day", F.to_date("fetched_at")),
        keys=("source", "fetch_day", "source_event_id"), non_empty=False)
    landed = day_rows.select(
        "source", "fetch_day", "source_event_id",
        F.replace(F.col("source_event_id"), F.lit("/"), F.lit("_")).alias("path_id"),
        "source_url", "fetched_at",
        F.coalesce(F.col("content_type"), F.lit(DEFAULT_CONTENT_TYPE)).alias("content_type"),
        "body", content_hash(F.col("body")).alias("content_hash"))
    return landed, quarantine


def raw_layer_job(spark: SparkSession, base: str) -> DataFrame:
    """Land the stored payloads as a partitioned raw layer in a fresh folder, the unusable ones apart; return the layer."""
    folder = scratch_path(spark, "raw-layer")
    land_raw_layer(read(spark, base, "raw_payload"), f"{folder}/payloads").write.parquet(f"{folder}/quarantine")
    return read_raw_layer(spark, f"{folder}/payloads")


BRONZE_INGEST_SQL = """
WITH v AS (
  SELECT *, CAST(fetched_at AS DATE) AS fetch_day FROM raw_payload
  WHERE source_event_id IS NOT NULL AND length(source_event_id) > 0
    AND body IS NOT NULL AND length(body) > 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, fetch_day, source_event_id
                               ORDER BY fetched_at DESC, body DESC, source_url DESC NULLS LAST,
                                        content_type DESC NULLS LAST) AS rn
  FROM v)
SELECT source, fetch_day, source_event_id, replace(source_event_id, '/', '_') AS path_id,
       source_url, fetched_at, coalesce(content_type, 'text/html') AS content_type, body,
       sha256(body) AS content_hash
FROM r WHERE rn = 1
"""


def land_raw_layer(raw: DataFrame, target: str) -> DataFrame:
    """Write raw-layer rows partitioned by source and fetch day; return the quarantine.

    Partitions are overwritten dynamically: loading a day again replaces that
    day's partitions and leaves every other day alone, so reruns never append.
    The rebalance hint lets adaptive execution split a large source-day into
    several files instead of one task.
    """
    landed, quarantine = raw_layer_rows(raw)
    spark = raw.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (landed.hint("rebalance", "source", "fetch_day")
         .write.mode("overwrite").partitionBy("source", "fetch_day").parquet(target))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return quarantine


def read_raw_layer(spark: SparkSession, path: str) -> DataFrame:
    """A landed raw layer, with sources as text whatever they look like."""
    # Columns that name folders are read last.
    return spark.read.schema(LAYER_SCHEMA).parquet(path).select(*LAYER_COLUMNS)


# -- replay ------------------------------------------------------------------

def replay(raw_layer_or_payloads: DataFrame, sources: Iterable[str], first_day, last_day) -> DataFrame:
    """Newest stored payload per listing among chosen sources and UTC fetch days.

    On a landed raw layer the source and day filters prune partitions; on the
    payload table they are pushed into the parquet scan.
    """
    df = raw_layer_or_payloads
    day = F.col("fetch_day") if "fetch_day" in df.columns else F.to_date("fetched_at")
    df = df.filter(F.col("source").isin(*list(sources))
                   & day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
                   & F.col("source_event_id").isNotNull() & (F.length("source_event_id") > 0))
    newest = newest_payloads(df, extra=())
    return newest.select("source", "source_event_id", "fetched_at", "body",
                         content_hash(F.col("body")).alias("content_hash"))


REPLAY_DEFAULT_SOURCES = ("ticketline", "catalogrun")
REPLAY_DEFAULT_DAYS = ("2026-05-01", "2026-06-30")


def replay_job(spark: SparkSession, base: str, sources=REPLAY_DEFAULT_SOURCES,
               days=REPLAY_DEFAULT_DAYS) -> DataFrame:
    """Re-read the stored payloads of some sources and days for re-parsing."""
    return replay(read(spark, base, "raw_payload"), sources, days[0], days[1])


BRONZE_REPLAY_SQL = f"""
WITH v AS (
  SELECT * FROM raw_payload
  WHERE source IN {tuple(REPLAY_DEFAULT_SOURCES)}
    AND CAST(fetched_at AS DATE) BETWEEN DATE '{REPLAY_DEFAULT_DAYS[0]}' AND DATE '{REPLAY_DEFAULT_DAYS[1]}'
    AND body IS NOT NULL AND length(body) > 0
    AND source_event_id IS NOT NULL AND length(source_event_id) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY source, source_event_id
                                   ORDER BY fetched_at DESC, body DESC) AS rn FROM v)
SELECT source, source_event_id, fetched_at, body, sha256(body) AS content_hash FROM r WHERE rn = 1
"""
