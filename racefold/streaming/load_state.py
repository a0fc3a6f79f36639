"""Load state kept current from raw payloads arriving as a stream.

Each listing's state is the newest payload seen so far (greatest fetched_at,
ties to the greatest body), its first and last fetch time. Spark's streaming
aggregation keeps that per listing in the checkpointed state store; in update
mode every micro-batch hands over only the listings it touched, already
folded with everything seen before, so late and repeated payloads are
absorbed by the aggregate itself: a late payload older than the newest one
can never win the ``max``.

Each micro-batch appends the listings it touched, with their folded values, to
a log folder named by its batch id; nothing else is rewritten, so a batch costs
what it touched, not the size of the state. A batch that is replayed after a
failure overwrites its own folder with the same rows, so a restart neither
loses nor double counts anything. The current state of a listing is its row
from the latest committed batch (a grouped ``max_by``, combined map-side), and
the final load state joins that with the stored source records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.operators.gate import parse_version_of
from racefold.session import ensure_session, scratch_path
from racefold.sources.bronze import content_hash, has_body
from racefold.sources.tables import read, read_stream, table_path

KEYS = ["source", "source_event_id"]


def listing_aggregates(payloads: DataFrame) -> DataFrame:
    """Per listing: newest non-empty payload, first and last fetch. Works on a stream or a table."""
    return (payloads.filter(has_body())
            .groupBy(*KEYS)
            .agg(F.max(F.struct("fetched_at", "body")).alias("newest"),
                 F.min("fetched_at").alias("first_fetch"),
                 F.max("fetched_at").alias("last_fetch")))


def _compact(agg: DataFrame) -> DataFrame:
    """Snapshot row shape: the body is replaced by its hash once the batch is folded."""
    return agg.select(*KEYS, F.col("newest.fetched_at").alias("newest_fetch"),
                      content_hash(F.col("newest.body")).alias("raw_hash"), "first_fetch", "last_fetch")


# -- the log, one folder per micro-batch ----------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose log folder was written completely."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def committed_bases(spark: SparkSession, root: str) -> list[int]:
    """Batch ids at which a compacted base of the log was written completely."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith("base=")
                  and fs.exists(st.getPath().suffix("/_SUCCESS")))


_STATE_COLS = ["newest_fetch", "raw_hash", "first_fetch", "last_fetch"]


def latest_snapshot(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """Each listing's row from the latest committed batch of the log (before ``below`` if given).

    Reading starts from the newest compacted base, if any, and adds only the
    batches written after it.
    """
    bases = [b for b in committed_bases(spark, root) if below is None or b < below]
    start = bases[-1] if bases else None
    ids = [b for b in committed_batches(spark, root)
           if (below is None or b < below) and (start is None or b > start)]
    parts = []
    if start is not None:
        parts.append(spark.read.parquet(f"{root}/base={start}").select(
            *KEYS, *_STATE_COLS, F.lit(start).cast("int").alias("batch")))
    if ids:
        log = spark.read.option("basePath", root).parquet(*[f"{root}/batch={b}" for b in ids])
        parts.append(log.select(*KEYS, *_STATE_COLS, F.col("batch").cast("int").alias("batch")))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (rows.groupBy(*KEYS).agg(F.max_by(F.struct(*_STATE_COLS), F.col("batch")).alias("s"))
            .select(*KEYS, *[F.col(f"s.{c}").alias(c) for c in _STATE_COLS]))


def compact_log(spark: SparkSession, root: str) -> int | None:
    """Write the current state as a base at the last committed batch; later reads start there.

    Older batch folders are left in place (readers skip them); returns the
    batch id of the new base, or None when the log is empty.
    """
    ids = committed_batches(spark, root)
    if not ids:
        return None
    state = latest_snapshot(spark, root)
    state.write.mode("overwrite").parquet(f"{root}/base={ids[-1]}")
    return ids[-1]


def _append_batch(root: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        _compact(batch).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return merge


def run_load_state_stream(spark: SparkSession, raw_path: str, log_root: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True):
    """Start (or resume) the stream; returns the query handle. ``available_now`` drains what exists."""
    ensure_session(spark)
    stream = read_stream(spark, raw_path, max_files=max_files)
    writer = (listing_aggregates(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_append_batch(log_root)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_state(records: DataFrame) -> DataFrame:
    """One stored row per listing; a listing stored twice keeps its latest record."""
    pick = F.max_by(F.struct("raw_hash", "parse_version", "first_seen_at", "last_seen_at"), F.col("record_id"))
    return records.groupBy(*KEYS).agg(pick.alias("s")).select(*KEYS, "s.*")


def load_state(stored: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    """Stored records brought up to date by the streamed listings."""
    if snapshot is None:
        return stored.select(*KEYS, "raw_hash", F.col("parse_version").cast("int"), "first_seen_at",
                             "last_seen_at")
    s = snapshot.select(*KEYS, F.col("raw_hash").alias("new_hash"), "first_fetch", "last_fetch",
                        F.lit(True).alias("seen"))
    j = stored.join(s, KEYS, "full_outer")
    streamed = F.coalesce(F.col("seen"), F.lit(False))
    return j.select(
        *KEYS,
        F.when(streamed, F.col("new_hash")).otherwise(F.col("raw_hash")).alias("raw_hash"),
        F.when(streamed, parse_version_of(F.col("source"))).otherwise(F.col("parse_version").cast("int"))
        .alias("parse_version"),
        F.coalesce(F.col("first_seen_at"), F.col("first_fetch")).alias("first_seen_at"),
        F.greatest(F.col("last_seen_at"), F.col("last_fetch")).alias("last_seen_at"))


def streaming_load_state_job(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Drain the stored payloads through the stream into fresh folders and return the load state."""
    root = scratch_path(spark, "load-state")
    q = run_load_state_stream(spark, table_path(base, "raw_payload"), f"{root}/log", f"{root}/checkpoint",
                              max_files=max_files)
    q.awaitTermination()
    return load_state(stored_state(read(spark, base, "source_record")),
                      latest_snapshot(spark, f"{root}/log"))


def batch_load_state(raw: DataFrame, records: DataFrame) -> DataFrame:
    """The same result computed in one batch over all payloads, the stream's twin."""
    return load_state(stored_state(records), _compact(listing_aggregates(raw)))


STREAMING_LOAD_STATE_SQL = """
WITH s AS (
    SELECT source, source_event_id,
           arg_max(struct_pack(raw_hash := raw_hash, parse_version := parse_version,
                               first_seen_at := first_seen_at, last_seen_at := last_seen_at), record_id) AS r
    FROM source_record GROUP BY 1, 2),
p AS (
    SELECT source, source_event_id, fetched_at, body FROM raw_payload
    WHERE body IS NOT NULL AND length(body) > 0),
a AS (
    SELECT source, source_event_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
           arg_max(body, struct_pack(t := fetched_at, b := body)) AS body
    FROM p GROUP BY 1, 2)
SELECT coalesce(s.source, a.source) AS source, coalesce(s.source_event_id, a.source_event_id) AS source_event_id,
       CASE WHEN a.source IS NOT NULL THEN sha256(a.body) ELSE s.r.raw_hash END AS raw_hash,
       CAST(CASE WHEN a.source IS NOT NULL THEN (CASE WHEN coalesce(s.source, a.source) = 'dumpfeed' THEN 3 ELSE 1 END)
                 ELSE s.r.parse_version END AS INTEGER) AS parse_version,
       coalesce(s.r.first_seen_at, a.first_fetch) AS first_seen_at,
       CASE WHEN s.r.last_seen_at IS NULL THEN a.last_fetch WHEN a.last_fetch IS NULL THEN s.r.last_seen_at
            ELSE greatest(s.r.last_seen_at, a.last_fetch) END AS last_seen_at
FROM s FULL OUTER JOIN a ON s.source = a.source AND s.source_event_id = a.source_event_id
"""
