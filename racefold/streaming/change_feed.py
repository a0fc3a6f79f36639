"""Status and price changes per catalogue listing, from payloads read as a stream.

Two parts:

1. The stream turns each arriving catalogue payload into a point (listing,
   fetch time, body, status, price) and appends it to a point table through
   Spark's file sink. The sink and its checkpoint commit each micro-batch
   exactly once, so a stream that is stopped and restarted neither loses nor
   repeats a point. The point table is the per-listing state.
2. The feed compares every point with the one before it in (fetch time, body)
   order. Because payloads may arrive late, the order is only known once they
   are all in, so the comparison runs over the point table rather than inside
   the stream; its answer never depends on arrival order or on restarts.

The "point before" is found without putting a listing's whole history in one
task (one hot listing may hold a large share of all fetches). Points are cut
into (listing, time slice) groups; inside a slice a ``lag`` window finds the
previous point, and the first point of a slice takes the last point of the
nearest earlier slice, found by a window over one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racefold.functions import payload as pj
from racefold.operators.changes import change_rows
from racefold.session import ensure_session, scratch_path
from racefold.sources.tables import read, read_stream, table_path

CATALOGUE = "catalogrun"
# Width of the time slices that split one listing's history across tasks.
SLICE_SECONDS = 3600


def catalogue_points(payloads: DataFrame) -> DataFrame:
    """Status and price of every catalogue event-product payload. Works on a stream or a table."""
    v = F.col("v")
    rows = (payloads.filter(F.col("source") == CATALOGUE)
            .select("source_event_id", "fetched_at", "body", pj.parse(F.col("body")).alias("v")))
    rows = rows.filter(pj.is_object(v, "$.item") & F.coalesce(pj.number(v, "$.item.event_product") == 1,
                                                              F.lit(False)))
    return rows.select("source_event_id", "fetched_at", "body",
                       pj.catalogue_status(v).alias("status"), pj.catalogue_price(v).alias("price"))


def run_points_stream(spark: SparkSession, raw_path: str, points_path: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Start (or resume) the stream that appends catalogue points to ``points_path``."""
    ensure_session(spark)
    stream = read_stream(spark, raw_path, max_files=max_files)
    writer = (catalogue_points(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", points_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def changes_from_points(points: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Change rows between consecutive points of each listing, ordered by (fetch time, body)."""
    # Exact repeats count once; different bodies at one fetch time are ordered by body.
    # The body is dropped right after it has given its rank.
    tie = F.dense_rank().over(Window.partitionBy("source_event_id", "fetched_at").orderBy("body"))
    pts = (points.select("source_event_id", "fetched_at", "status", "price", tie.alias("tie"))
           .distinct()
           .withColumn("slice", F.floor(F.unix_micros("fetched_at") / F.lit(slice_seconds * 1_000_000))))

    order = ["fetched_at", "tie"]
    w = Window.partitionBy("source_event_id", "slice").orderBy(*order)
    inside = pts.select("*", F.lag("status").over(w).alias("prev_status"),
                        F.lag("price").over(w).alias("prev_price"),
                        (F.row_number().over(w) == 1).alias("first_in_slice"))

    # One row per (listing, slice): its last point, and the last point of the slice before it.
    last = (pts.groupBy("source_event_id", "slice")
            .agg(F.max(F.struct(*order, "status", "price")).alias("last")))
    prev_slice = last.select("source_event_id", "slice", F.lag("last").over(
        Window.partitionBy("source_event_id").orderBy("slice")).alias("before"))

    firsts = (inside.filter("first_in_slice").drop("prev_status", "prev_price")
              .join(prev_slice, ["source_event_id", "slice"])
              .select("source_event_id", "fetched_at", "status", "price",
                      F.col("before.status").alias("prev_status"), F.col("before.price").alias("prev_price"),
                      F.col("before").isNotNull().alias("has_prev")))
    rest = inside.filter(~F.col("first_in_slice")).select(
        "source_event_id", "fetched_at", "status", "price", "prev_status", "prev_price",
        F.lit(True).alias("has_prev"))
    pairs = firsts.unionByName(rest).filter("has_prev")

    rows = change_rows(F.col("source_event_id"), F.col("prev_status"), F.col("status"),
                       F.col("prev_price"), F.col("price"), F.col("fetched_at"))
    return (pairs.select(F.explode(rows).alias("c"))
            .select(F.col("c.event_id").alias("source_event_id"), "c.field", "c.old_value", "c.new_value",
                    "c.detected_at"))


def streaming_change_feed_job(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Drain the stored payloads through the stream into a fresh point table and return the feed."""
    root = scratch_path(spark, "change-feed")
    q = run_points_stream(spark, table_path(base, "raw_payload"), f"{root}/points", f"{root}/checkpoint",
                          max_files=max_files)
    q.awaitTermination()
    return changes_from_points(spark.read.parquet(f"{root}/points"))


def batch_change_feed_job(spark: SparkSession, base: str) -> DataFrame:
    """The same feed computed in one batch, the stream's twin."""
    return changes_from_points(catalogue_points(read(spark, base, "raw_payload")))


STREAMING_CHANGE_FEED_SQL = f"""
WITH p AS (
    SELECT DISTINCT source_event_id, fetched_at, body,
           {pj.sql_catalogue_status('body')} AS status, {pj.sql_catalogue_price('body')} AS price
    FROM raw_payload
    WHERE source = '{CATALOGUE}' AND json_valid(body) AND json_type(body, '$.item') = 'OBJECT'
      AND json_type(body, '$.item.event_product') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND CAST(json_extract_string(body, '$.item.event_product') AS DOUBLE) = 1),
o AS (
    SELECT source_event_id, fetched_at, status, price,
           lag(status) OVER w AS prev_status, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
    FROM p WINDOW w AS (PARTITION BY source_event_id ORDER BY fetched_at, body))
SELECT source_event_id, 'registration_status' AS field, prev_status AS old_value, status AS new_value,
       fetched_at AS detected_at
FROM o WHERE rn > 1 AND prev_status IS DISTINCT FROM status
UNION ALL
SELECT source_event_id, 'price', CAST(prev_price AS VARCHAR), CAST(price AS VARCHAR), fetched_at
FROM o WHERE rn > 1 AND prev_price IS NOT NULL AND price IS NOT NULL AND prev_price <> price
"""
