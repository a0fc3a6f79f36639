"""Per-source parse jobs into one common event-row shape, and the views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from racefold.session import scratch_path
from racefold.sources.bronze import ONE_EACH, newest_payloads
from racefold.sources.tables import read

# Parse job of each source: (raw payloads, attribute dictionary, gazetteer, run date) -> rows.
PARSERS = {
}


def parse_source(source: str, raw: DataFrame, options: DataFrame, gazetteer: DataFrame, today=None) -> DataFrame:
    """One source's newest payloads parsed into the common row shape."""
    return PARSERS[source](raw, options, gazetteer, today)


def newest_by_source(raw: DataFrame) -> DataFrame:
    """Each listing's newest payload, written in one folder for each source."""
    spark = raw.sparkSession
    path = scratch_path(spark, "newest-payloads")
    newest = newest_payloads(raw, sources=PARSERS).withColumn(ONE_EACH, F.lit(True))
    newest.write.partitionBy("source").parquet(path)
    return spark.read.schema(newest.schema).parquet(path)


def all_sources(raw: DataFrame, options: DataFrame, gazetteer: DataFrame, today=None) -> DataFrame:
    """Every source's newest payloads parsed into the common row shape, invalid rows dropped.

    The payloads are read once: the newest of each listing go to a folder of their source, where the
    source's parser finds them without reading the others.
    """
    newest = newest_by_source(raw)
    parts = [parse_source(s, newest, options, gazetteer, today) for s in PARSERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_sources_job(spark: SparkSession, base: str, today=None) -> DataFrame:
    """Every source's newest payloads parsed into the common event-row shape."""
    return all_sources(read(spark, base, "raw_payload"), read(spark, base, "attr_option"),
                       read(spark, base, "place_gazetteer"), today)


def statuses_job(spark: SparkSession, base: str, today=None) -> DataFrame:
    """Registration status each source's rules give each listing."""
    return all_sources_job(spark, base, today).select("source", "source_event_id", "registration_status")


def distance_lists_job(spark: SparkSession, base: str, today=None) -> DataFrame:
    """Distance list each source's rules build for each listing."""
    return all_sources_job(spark, base, today).select("source", "source_event_id", "distances")


def normalised_rows_job(spark: SparkSession, base: str, today=None) -> DataFrame:
    return all_sources_job(spark, base, today).select("source", "source_event_id", "state", "country")
