"""Upkeep of the loaded tables and of the runs that fill them: old events and failing sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racefold.functions.fields import local_date, sql_local_date
from racefold.session import checkpoint_dir, scratch_path
from racefold.sources.tables import read, table_path

# Events that took place before this day are removed by default.
PURGE_BEFORE = "2026-03-01"
PURGED_TABLES = ("race_event", "race_distance", "race_alias", "race_change", "source_record")


def source_outages(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs of each source, and when it ran again.

    Runs that left a source out neither end nor lengthen its outage. An outage without a
    recovery time still lasts.
    """
    order = Window.partitionBy("source").orderBy("started_at", "source_run_id")
    failed = F.col("outcome") == "failed"
    # Failed runs with the same number of successes before them belong together.
    marked = (runs.withColumn("failed", failed).withColumn("successes", F.count(F.when(~failed, 1)).over(order))
              .withColumn("next_start", F.lead("started_at").over(order)))
    place = F.struct("started_at", "source_run_id")
    return (marked.filter("failed").groupBy("source", "successes").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("failed_runs"), F.max_by("next_start", place).alias("recovered_at"))
        .select(F.col("first.source_run_id").alias("first_run_id"), "source", F.col("first.started_at").alias("failed_since"),
                "failed_runs", "recovered_at"))


def source_outages_job(spark: SparkSession, base: str) -> DataFrame:
    """Outages of every source in the run log: since when, how many runs, and when it recovered."""
    return source_outages(read(spark, base, "source_run"))


SOURCE_OUTAGES_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY started_at, source_run_id) AS n,
                  row_number() OVER (PARTITION BY source, outcome = 'failed' ORDER BY started_at, source_run_id) AS k
           FROM source_run),
g AS (SELECT source, n - k AS island, min(n) AS lo, max(n) AS hi, count(*) AS failed_runs
      FROM o WHERE outcome = 'failed' GROUP BY 1, 2)
SELECT a.source_run_id AS first_run_id, g.source, a.started_at AS failed_since, failed_runs, b.started_at AS recovered_at
FROM g JOIN o a ON a.source = g.source AND a.n = g.lo LEFT JOIN o b ON b.source = g.source AND b.n = g.hi + 1
"""


def purge_past_events(tables: dict[str, DataFrame], cutoff: str = PURGE_BEFORE) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What a purge removes, per event, and the tables as they are after it.

    Events dated before ``cutoff`` go with their distances, aliases and changes. Their source
    records stay without an event, so that an unchanged listing isn't taken for a new one.
    Undated events stay.
    """
    day = local_date(F.col("start_at"))
    gone = tables["race_event"].filter(day < F.lit(cutoff).cast("date")).select("event_id", day.alias("start_date"))
    report = gone
    for name, column in (("race_distance", "distances"), ("race_alias", "aliases"), ("race_change", "changes"), ("source_record", "records")):
        counts = tables[name].filter("event_id IS NOT NULL").groupBy("event_id").agg(F.count(F.lit(1)).alias(column))
        report = report.join(counts, "event_id", "left").withColumn(column, F.coalesce(column, F.lit(0).cast("long")))
    ids = gone.select("event_id")
    after = {n: tables[n].join(ids, "event_id", "left_anti").select(*tables[n].columns) for n in PURGED_TABLES[:-1]}
    records = tables["source_record"]
    marked = records.join(ids.select(F.col("event_id").alias("_gone")), F.col("event_id") == F.col("_gone"), "left")
    after["source_record"] = marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "event_id" else F.col(c)
                                             for c in records.columns])
    return report, after


def write_purged(tables: dict[str, DataFrame], target: str, cutoff: str = PURGE_BEFORE) -> DataFrame:
    """Write the tables without long-past events into a new folder; return what was removed."""
    report, after = purge_past_events(tables, cutoff)
    for name, table in after.items():
        table.write.parquet(table_path(target, name))
    return report


def purge_past_events_job(spark: SparkSession, base: str, cutoff: str = PURGE_BEFORE) -> DataFrame:
    """Remove long-past events from a copy of the loaded tables and count what hung on each."""
    tables = {n: read(spark, base, n) for n in PURGED_TABLES}
    checkpoint_dir(spark)
    return write_purged(tables, scratch_path(spark, "purged"), cutoff)


PURGE_PAST_EVENTS_SQL = f"""
SELECT event_id, {sql_local_date('start_at')} AS start_date,
       (SELECT count(*) FROM race_distance d WHERE d.event_id = e.event_id) AS distances,
       (SELECT count(*) FROM race_alias a WHERE a.event_id = e.event_id) AS aliases,
       (SELECT count(*) FROM race_change c WHERE c.event_id = e.event_id) AS changes,
       (SELECT count(*) FROM source_record r WHERE r.event_id = e.event_id) AS records
FROM race_event e WHERE {sql_local_date('start_at')} < DATE '{PURGE_BEFORE}'
"""
