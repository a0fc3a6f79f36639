"""Lowest price of every event over time, from all stored payloads of its priced listings.

A listing keeps the price of a payload until its next payload. An event offers the least known
price of its listings at any time. Listings can have very many payloads, so histories are cut by
day: what happens within a day is ordered there, and days are linked through one row each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racefold.functions import payload as pj
from racefold.operators.silver.json_sources import CATALOGUE, MIN_PRICE_RULES_SQL, SHOP, min_prices
from racefold.session import checkpoint_dir
from racefold.sources.tables import read

PAYLOAD = ("source", "source_event_id", "fetched_at")


def listing_prices(raw: DataFrame) -> DataFrame:
    """(source, source_event_id, fetched_at, price): one price per listing and fetch time.

    Of different payloads fetched at one time the greatest body counts. Only where their prices
    differ are the bodies compared, so that bodies are not shuffled for all others.
    """
    seen = min_prices(raw).groupBy(*PAYLOAD).agg(
        F.min("price").alias("price"), F.max("price").alias("most"),
        (F.count("price") < F.count(F.lit(1))).alias("some_unknown"))
    unclear = F.col("price").isNotNull() & ((F.col("price") != F.col("most")) | F.col("some_unknown"))
    priced = raw.filter(F.col("source").isin(SHOP, CATALOGUE) & pj.is_object(pj.parse(F.col("body"))))
    chosen = (priced.join(seen.filter(unclear).select(*PAYLOAD), [*PAYLOAD], "left_semi")
              .groupBy(*PAYLOAD).agg(F.max("body").alias("body")))
    return seen.filter(~unclear).select(*PAYLOAD, "price").unionByName(min_prices(chosen))


def with_neighbours(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with ``before``, the price of the row before (as a struct; null: first row), and ``next_at``.

    Rows are ordered by ``at`` within their keys, day by day; only first times and last prices
    of the days are ordered as a whole.
    """
    dated = rows.withColumn("day", F.to_date("at"))
    whole, daily = Window.partitionBy(*keys).orderBy("day"), Window.partitionBy(*keys, "day").orderBy("at")
    days = (dated.groupBy(*keys, "day").agg(F.min("at").alias("first_at"), F.max_by(F.struct("price"), "at").alias("closing"))
            .select(*keys, "day", F.lag("closing").over(whole).alias("day_before"), F.lead("first_at").over(whole).alias("day_after")))
    return (dated.withColumn("before", F.lag(F.struct("price")).over(daily)).withColumn("next_at", F.lead("at").over(daily))
            .join(days, [*keys, "day"])
            .withColumn("before", F.coalesce("before", "day_before")).withColumn("next_at", F.coalesce("next_at", "day_after"))
            .drop("day_before", "day_after"))


def changes_only(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose price differs from the one before, unknown prices being equal to each other."""
    marked = with_neighbours(rows, keys)
    return marked.filter(F.col("before").isNull() | ~F.col("before.price").eqNullSafe(F.col("price"))).drop("before", "next_at")


def opening_prices(changes: DataFrame) -> DataFrame:
    """What each listing of an event cost before each day on which any price of the event changes."""
    closing = changes.groupBy("event_id", "listing", "day").agg(F.max_by(F.struct("price"), "at").alias("closing"))
    days = changes.select("event_id", "day").distinct().join(changes.select("event_id", "listing").distinct(), "event_id")
    so_far = Window.partitionBy("event_id", "listing").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.join(closing, ["event_id", "listing", "day"], "left")
            .withColumn("opening", F.last("closing", ignorenulls=True).over(so_far)).filter("opening IS NOT NULL")
            .select("event_id", "day", F.lit(None).cast("timestamp").alias("at"), "listing", F.col("opening.price").alias("price")))


def sweep(changes: DataFrame) -> DataFrame:
    """(event_id, at, price): the least known price at every time when a price of the event changes.

    Each day of an event is read in order, with the prices open at its start first. A task
    remembers the current price of each listing of one event.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, moment, current, open_prices, out = None, None, {}, [], []

        def close():
            if moment is not None:
                while open_prices and current.get(open_prices[0][1]) != open_prices[0][0]:
                    heapq.heappop(open_prices)
                out.append((group[0], moment, open_prices[0][0] if open_prices else None))

        for batch in batches:
            for event, day, at, listing, cents in zip(*(c.to_pylist() for c in batch.columns)):
                if (event, day) != group:
                    close()
                    group, moment, current, open_prices = (event, day), None, {}, []
                elif at != moment:
                    close()
                moment = at
                current[listing] = cents
                if cents is not None:
                    heapq.heappush(open_prices, (cents, listing))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["event_id", "at", "cents"])
                out = []
        close()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["event_id", "at", "cents"])

    rows = changes.select("event_id", "day", "at", "listing", "price").unionByName(opening_prices(changes))
    return (rows.repartition("event_id", "day").sortWithinPartitions("event_id", "day", F.asc_nulls_first("at"))
            .select("event_id", F.unix_date("day").alias("day"), F.unix_micros("at").alias("at"), "listing",
                    (F.col("price") * 100).cast("long").alias("cents"))
            .mapInArrow(run, "event_id long, at long, cents long")
            .select("event_id", F.timestamp_micros("at").alias("at"), (F.col("cents") / F.lit(100).cast("decimal(3,0)"))
                    .cast("decimal(10,2)").alias("price")))


def price_history(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Periods of an unchanged known least price per event; the last one of an event has no end."""
    checkpoint_dir(raw.sparkSession)
    links = records.filter(F.col("event_id").isNotNull() & F.col("source").isin(SHOP, CATALOGUE)).select(
        "source", "source_event_id", "event_id").distinct()
    points = listing_prices(raw).withColumnRenamed("fetched_at", "at")
    changes = (changes_only(points, ["source", "source_event_id"]).join(links, ["source", "source_event_id"])
               .select("event_id", F.concat_ws("\u0001", "source", "source_event_id").alias("listing"), "day", "at", "price")
               .checkpoint())
    least = changes_only(sweep(changes), ["event_id"]).drop("day")
    return (with_neighbours(least, ["event_id"]).filter("price IS NOT NULL")
            .select("event_id", F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"), "price"))


def price_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Lowest price of every event over time, for price charts and lowest-ever prices."""
    return price_history(read(spark, base, "raw_payload"), read(spark, base, "source_record"))


# The greatest body of each fetch time, priced by the rules, then looked up at every fetch time of the event.
EVENT_PRICE_HISTORY_SQL = f"""
WITH picked AS (SELECT source, source_event_id, fetched_at, max(body) AS body FROM raw_payload
                WHERE source IN ('{SHOP}', '{CATALOGUE}') AND {pj.sql_is_object('body')} GROUP BY ALL),
priced AS ({MIN_PRICE_RULES_SQL.replace("raw_payload", "picked").replace("WITH n AS", "WITH n AS MATERIALIZED")}),
links AS (SELECT DISTINCT source, source_event_id, event_id FROM source_record
          WHERE event_id IS NOT NULL AND source IN ('{SHOP}', '{CATALOGUE}')),
pts AS (SELECT event_id, source || ':' || source_event_id AS listing, fetched_at AS moment, price
        FROM priced JOIN links USING (source, source_event_id)),
moments AS (SELECT DISTINCT event_id, moment, listing FROM (SELECT DISTINCT event_id, moment FROM pts)
            JOIN (SELECT DISTINCT event_id, listing FROM pts) USING (event_id)),
least AS (SELECT m.event_id, m.moment, min(p.price) AS price FROM moments m
          ASOF JOIN pts p ON m.event_id = p.event_id AND m.listing = p.listing AND m.moment >= p.moment GROUP BY 1, 2),
changed AS (SELECT * FROM (SELECT *, lag(price) OVER w AS before, row_number() OVER w AS n FROM least
                           WINDOW w AS (PARTITION BY event_id ORDER BY moment))
            WHERE n = 1 OR price IS DISTINCT FROM before)
SELECT event_id, valid_from, valid_to, price
FROM (SELECT event_id, moment AS valid_from, lead(moment) OVER (PARTITION BY event_id ORDER BY moment) AS valid_to, price FROM changed)
WHERE price IS NOT NULL
"""
