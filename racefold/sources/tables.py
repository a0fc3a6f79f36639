"""Reading the loaded tables.

Every table is one parquet dataset under a base folder, named after the table.
Reads are lazy: each job selects and filters what it needs, and Catalyst pushes
both into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racefold.session import ensure_session, scratch_path

TABLES = (
    "raw_payload", "race_event", "source_record", "race_distance", "race_alias",
    "match_review", "review_verdict", "race_change", "organizer", "place_gazetteer",
    "geo_cache", "attr_option", "site_page", "source_run",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from the base folder."""
    ensure_session(spark)
    return spark.read.parquet(table_path(base, name))


def rewritten(table: DataFrame, name: str) -> DataFrame:
    """The next version of a table: written into a fresh folder and read from there.

    The stored version is left alone, so that a job can be repeated.
    """
    spark = table.sparkSession
    path = table_path(scratch_path(spark, "tables"), name)
    table.write.parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, base).race_event`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = ensure_session(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read(self.spark, self.base, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, path: str, schema=None, max_files: int | None = None) -> DataFrame:
    """Read a parquet table as a stream of new files.

    A table stored as a folder of files is streamed from that folder. A table
    stored as one file is streamed from its parent folder with a file-name
    filter, since a stream source must be a folder. The schema is taken from
    the table itself unless given.
    """
    ensure_session(spark)
    if schema is None:
        schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
