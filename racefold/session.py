"""Session settings and run-wide defaults.

Every job reads timestamps as UTC instants and cuts dates at the listings' own
offset (UTC-3), so the session time zone must be UTC. ``ensure_session`` sets
that on whatever session a caller hands in; ``build_session`` makes a fresh one
with the settings the jobs are tuned for.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Offset at which all publishers state local start times.
LOCAL_OFFSET = "-03:00"


@dataclass(frozen=True)
class RunDefaults:
    """Clock of a run. Jobs take these as parameters; these are the defaults.

    The default clock sits at the end of the fetch window of the stored
    payloads so that repeated runs over the same tables give the same answer.
    """

    now: dt.datetime = dt.datetime(2026, 8, 1, 0, 0, 0)
    today: dt.date = dt.date(2026, 8, 1)


def run_defaults() -> RunDefaults:
    return RunDefaults()


def ts_literal(value: dt.datetime | str | None):
    """A timestamp literal read as UTC wall time (naive datetimes are UTC)."""
    from pyspark.sql import functions as F
    if value is None:
        value = run_defaults().now
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def date_literal(value: dt.date | str | None):
    from pyspark.sql import functions as F
    if value is None:
        value = run_defaults().today
    return F.lit(str(value)).cast("date")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "racefold", driver_memory: str = "8g") -> SparkSession:
    """Build a session with the settings the jobs expect."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Parsing is regex-heavy per byte: let small post-shuffle stages keep enough
        # partitions for every core instead of merging them into one 1 MB partition.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return ensure_session(spark)


def ensure_session(spark: SparkSession) -> SparkSession:
    """Make a caller's session fit the jobs: UTC clock, adaptive execution, package on executors."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Bodies and texts can be long: bound what a task hands to its Python worker at a time.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers when it runs from a source checkout.

    The Arrow UDFs and grouped-map functions live in this package, so the
    workers must be able to import it. An installed package is already on
    their path; in a local session a checkout is zipped once per application
    and added with ``addPyFile``. A cluster deployment ships the package with
    the job (``--py-files`` or an installed wheel), so nothing is done there.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in here or "dist-packages" in here or not sc.master.startswith("local"):
        _SHIPPED.add(app)
        return
    import zipfile
    folder = tempfile.mkdtemp(prefix="racefold-pkg-")
    archive = os.path.join(folder, "racefold.zip")
    root = os.path.dirname(here)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(here):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for f in filenames:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    one gets a fresh folder of its own; a cluster session without one is an
    error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="racefold-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint rows and remove the shuffle files that went into them, instead of keeping both.

    Spark otherwise leaves those files until the JVM collects what refers to them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(setting, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for one job's own files."""
    base = checkpoint_dir(spark)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(base, f"{name}-{stamp}-{os.getpid()}")
