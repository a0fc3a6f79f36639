"""Shards cut along a Hilbert curve through several metadata columns.

Files whose rows are close in every column let a reader skip most of them on a filter on any
one. Each column is quantised to the same number of levels, the levels are the coordinates of
a cell, and rows are ordered by the cell's place on a Hilbert curve, along which neighbours
differ by one step in one column. Equal runs of that order are the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from racefold.llm.common import numbered
from racefold.sources.tables import read

BITS = 6
SHARDS = 24


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates (rows x dimensions).

    Works from the highest bit down: each level's quadrant says which lower bits are inverted
    or exchanged, then the bits of all dimensions are interleaved and read as a Gray code.
    """
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            upper = (x[:, d] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] = np.where(upper, x[:, 0] ^ low, x[:, 0] ^ swap)
            x[:, d] ^= swap
    gray = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            gray = (gray << 1) | ((x[:, d] >> level) & 1)
    shift = 1
    while shift < bits * dims:
        gray ^= gray >> shift
        shift *= 2
    return gray


def _curve_column(levels: list[Column], bits: int) -> Column:
    @F.pandas_udf("long")
    def place(*coordinates: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(coordinates), bits))

    return place(*levels)


def quantised(df: DataFrame, column: str, bits: int, name: str) -> DataFrame:
    """Add a level from 0 to 2^bits - 1 for a column, in its order; nulls take level 0.

    Numbers are cut at quantiles over all rows. Texts are cut at equal numbers of distinct values.
    """
    levels = 1 << bits
    if isinstance(df.schema[column].dataType, StringType):
        values = numbered(df.filter(F.col(column).isNotNull()).select(column).distinct(), column, name="_place")
        size = values.count()
        table = values.select(F.col(column).alias("_value"),
                              F.floor(F.col("_place") * levels / max(size, 1)).cast("long").alias(name))
        return (df.join(table, df[column] == F.col("_value"), "left").drop("_value")
                .withColumn(name, F.coalesce(name, F.lit(0).cast("long"))))
    cuts = df.agg(F.percentile_approx(column, [i / levels for i in range(1, levels)], 10 * levels)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<long>")
    return df.withColumn(name, F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col(column))).cast("long"),
                                          F.lit(0).cast("long")))


def curve_shards(df: DataFrame, columns: list[str], tie: str, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add ``curve``, ``shard`` (from 0) and ``slot`` (from 0 in each shard) to every row.

    Shards hold equal numbers of rows, at most one apart. ``tie`` orders rows of one cell.
    Nulls in a column count as its least value; repeated rows take slots of their own; an
    empty table gives an empty result. The names of added columns replace equal ones.
    """
    names = [f"_level{i}" for i in range(len(columns))]
    for column, name in zip(columns, names):
        df = quantised(df, column, bits, name)
    placed = df.withColumn("curve", _curve_column([F.col(n) for n in names], bits)).drop(*names)
    ordered = numbered(placed, "curve", tie, name="_row")
    total = max(ordered.count(), 1)
    return (ordered.withColumn("shard", F.expr(f"cast(_row * {shards} div {total} as int)"))
            .withColumn("slot", F.expr(f"_row - (shard * {total}L + {shards - 1}) div {shards}")).drop("_row"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder, rows in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards_job(spark: SparkSession, base: str) -> DataFrame:
    """Put all documents into 24 shards of equal row counts by language, source and length.

    ``size`` is the text's UTF-8 bytes plus 8, ``text_crc32`` its checksum; a null text counts
    as an empty one. The shards follow the ``rows`` law: their counts are at most one apart.
    """
    text = F.coalesce("text", F.lit(""))
    meta = read(spark, base, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return curve_shards(meta, ["lang", "source", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
