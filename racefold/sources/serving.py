"""Tables that serve searches: written once for each version of the stored table they come from.

A search over all events would read every one of them. A serving table holds the same rows laid
out by what the search asks for, so that only a few of its folders are read. It is written into
the shared checkpoint folder when a session first needs it, and again after the stored table
has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from racefold.session import ensure_session, scratch_path
from racefold.sources.tables import table_path

# Folder of each serving table written by this process, by session, layout and version of the stored tables.
_WRITTEN: dict[tuple, str] = {}


def stored_version(spark: SparkSession, path: str) -> tuple:
    """What tells one version of a stored table from another: its files, their total size and the last change."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (hash(tuple(sorted(spark.read.parquet(path).inputFiles()))), fs.getContentSummary(folder).getLength(),
            fs.getFileStatus(folder).getModificationTime())


def written_once(spark: SparkSession, base: str, layout: str, tables: list[str],
                 write: Callable[[str], None]) -> DataFrame:
    """The serving table ``layout`` made from the stored ``tables``; ``write`` gets the folder to write it to."""
    ensure_session(spark)
    paths = [table_path(base, t) for t in tables]
    key = (spark.sparkContext.applicationId, layout, *((p, stored_version(spark, p)) for p in paths))
    if key not in _WRITTEN:
        path = scratch_path(spark, layout)
        write(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])
