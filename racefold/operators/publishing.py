"""What the app serves without joins or scans: one document for each event, and counts for the search filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.functions.fields import local_date, sql_local_date
from racefold.session import date_literal, run_defaults, scratch_path
from racefold.sources.tables import read

# Instants keep their microseconds in the files.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def sorted_structs(order: list[Column], fields: list[str]) -> Column:
    """Aggregate: the different structs of some columns in an order that has nulls last."""
    keys = [k for i, c in enumerate(order) for k in (c.isNull().alias(f"no{i}"), c.alias(f"key{i}"))]
    found = F.array_sort(F.collect_set(F.struct(*keys, F.struct(*fields).alias("value"))))
    return F.transform(found, lambda x: x["value"])


def event_documents(events: DataFrame, organizers: DataFrame, distances: DataFrame, records: DataFrame,
                    changes: DataFrame) -> DataFrame:
    """Every event with its organizer, distances, sources and latest change in one row.

    An event without distances or sources has empty lists. Each table is brought to one row an event before it
    is joined, so no event is repeated, and rows of unknown events fall away.
    """
    offered = distances.groupBy("event_id").agg(
        sorted_structs([F.col("distance_km"), F.col("label")], ["label", "distance_km"]).alias("distances"))
    listed = records.filter("event_id IS NOT NULL").groupBy("event_id").agg(
        sorted_structs([F.col("source"), F.col("source_event_id"), F.col("source_url")],
                       ["source", "source_event_id", "source_url"]).alias("sources"))
    changed = changes.groupBy("event_id").agg(F.max("detected_at").alias("last_change_at"))
    named = organizers.select("organizer_id", F.col("name").alias("organizer"))
    rows = (events.join(named, "organizer_id", "left").join(offered, "event_id", "left")
            .join(listed, "event_id", "left").join(changed, "event_id", "left"))

    def or_empty(column):
        return F.coalesce(column, F.array().cast(rows.schema[column].dataType)).alias(column)

    return rows.select("event_id", "slug", "name", "start_at", "registration_status", "city", "state", "country",
                       "price", "organizer", or_empty("distances"), or_empty("sources"), "last_change_at")


def publish_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write documents as JSON lines and return what the files hold."""
    documents.write.options(**JSON_TIME).json(path)
    return documents.sparkSession.read.schema(documents.schema).options(**JSON_TIME).json(path)


def event_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Every event as one self-contained document, written as JSON lines and read back."""
    tables = ("race_event", "organizer", "race_distance", "source_record", "race_change")
    return publish_documents(event_documents(*(read(spark, base, t) for t in tables)),
                             scratch_path(spark, "event-documents"))


EVENT_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT event_id, label, distance_km FROM race_distance),
dl AS (SELECT event_id, list({'label': label, 'distance_km': distance_km}
                             ORDER BY distance_km NULLS LAST, label NULLS LAST) AS distances FROM d GROUP BY event_id),
s AS (SELECT DISTINCT event_id, source, source_event_id, source_url FROM source_record),
sl AS (SELECT event_id, list({'source': source, 'source_event_id': source_event_id, 'source_url': source_url}
                             ORDER BY source, source_event_id, source_url NULLS LAST) AS sources FROM s GROUP BY event_id),
c AS (SELECT event_id, max(detected_at) AS last_change_at FROM race_change GROUP BY event_id)
SELECT e.event_id, e.slug, e.name, e.start_at, e.registration_status, e.city, e.state, e.country, e.price,
       o.name AS organizer, coalesce(distances, []), coalesce(sources, []), last_change_at
FROM race_event e LEFT JOIN organizer o USING (organizer_id) LEFT JOIN dl USING (event_id)
LEFT JOIN sl USING (event_id) LEFT JOIN c USING (event_id)
"""

# Filters of which an event has one value at most; it can have any number of distances.
PLACE_AND_TIME = ("country", "month", "state", "city")


def search_facets(events: DataFrame, distances: DataFrame, today=None) -> DataFrame:
    """Upcoming events, and open ones among them, for each combination of the listing's filters.

    A null means that a filter isn't set. Events without a value count only where its filter isn't set.
    """
    kms = (distances.filter(F.col("distance_km").isNotNull()).groupBy("event_id")
           .agg(F.collect_set("distance_km").alias("kms")))
    day = local_date(F.col("start_at"))
    upcoming = events.filter(day >= date_literal(today)).join(kms, "event_id", "left")
    # A row for each distance of an event, and one for the filter not being set.
    any_km = F.array(F.lit(None).cast("decimal(7,4)"))
    rows = upcoming.select("country", F.trunc(day, "month").alias("month"), "state", "city",
                           (F.col("registration_status") == "open").alias("open"),
                           F.explode(F.concat(F.coalesce("kms", F.array().cast("array<decimal(7,4)>")), any_km))
                           .alias("distance_km"))
    sets = [[F.col(c) for c in (*chosen, "distance_km")]
            for n in range(len(PLACE_AND_TIME) + 1) for chosen in combinations(PLACE_AND_TIME, n)]
    counts = rows.groupingSets(sets, *PLACE_AND_TIME, "distance_km").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("open").alias("open_events"),
        *[F.grouping(c).alias(f"any_{c}") for c in PLACE_AND_TIME])
    for c in PLACE_AND_TIME:
        counts = counts.filter(F.col(c).isNotNull() | (F.col(f"any_{c}") == 1))
    return counts.select(*PLACE_AND_TIME, "distance_km", "events", "open_events")


def search_facets_job(spark: SparkSession, base: str, today=None) -> DataFrame:
    """Counts of upcoming events for every combination of the listing's filters."""
    return search_facets(read(spark, base, "race_event"), read(spark, base, "race_distance"), today)


SEARCH_FACETS_SQL = f"""
WITH e AS (SELECT event_id, country, CAST(date_trunc('month', {sql_local_date('start_at')}) AS DATE) AS month, state, city,
                  registration_status
           FROM race_event WHERE {sql_local_date('start_at')} >= DATE '{run_defaults().today}'),
k AS (SELECT DISTINCT event_id, distance_km FROM race_distance WHERE distance_km IS NOT NULL
      UNION ALL SELECT event_id, NULL FROM e),
c AS (SELECT country, month, state, city, distance_km, count(DISTINCT event_id) AS events,
             count(DISTINCT event_id) FILTER (registration_status = 'open') AS open_events,
             grouping(country) AS a, grouping(month) AS b, grouping(state) AS s, grouping(city) AS t
      FROM e JOIN k USING (event_id) GROUP BY distance_km, CUBE (country, month, state, city))
SELECT country, month, state, city, distance_km, events, open_events FROM c
WHERE (country IS NOT NULL OR a = 1) AND (month IS NOT NULL OR b = 1) AND (state IS NOT NULL OR s = 1)
  AND (city IS NOT NULL OR t = 1)
"""
