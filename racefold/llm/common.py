"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racefold.session import checkpoint_dir

# A word is a run of characters other than the six ASCII white-space characters,
# which is also how ``bytes.split()`` cuts UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"

# Texts handed to a task's Python code at a time.
SLICE_ROWS = 128

_IN_PARTITION = (1 << 33) - 1


def word_count(text: Column) -> Column:
    """Number of words of a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def per_text(df: DataFrame, key: str, text: str, columns: str,
             start: Callable[[], Callable[[list], list]], slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per row of ``df``: its key and what Python code makes of its whole text.

    ``start`` runs once per task and returns a function from a list of texts (null: None)
    to the listed result columns. Texts pass through in bounded slices.
    """
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, {columns}"
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(target)
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                made = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(arrow.field(0).type)]
                    + [pa.array(c, type=arrow.field(i + 1).type) for i, c in enumerate(made)], schema=arrow)
        # Workers live on after their task; what they no longer use goes back.
        pa.default_memory_pool().release_unused()

    return df.select(F.col(key), F.col(text)).mapInArrow(run, target)


def key_runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Cut sorted record batches into runs of equal leading columns, as numpy columns.

    Rows of one run may span batches; only the run at hand is held.
    """
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        changed = np.zeros(len(columns[0]) - 1, dtype=bool)
        for c in columns[:keys]:
            changed |= c[1:] != c[:-1]
        cuts = np.flatnonzero(changed) + 1
        begin = 0
        for end in cuts:
            yield [c[begin:end] for c in columns]
            begin = end
        held = [c[begin:] for c in columns]
    if held is not None and len(held[0]):
        yield held


def numbered(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Number all rows from 0 in the given order, which should be total.

    Rows are dealt out by ranges of the order and numbered within each partition; the only
    thing that travels to every task is one count per partition. The dealt rows are
    checkpointed, so that both passes see the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    dealt = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_at", F.monotonically_increasing_id())).checkpoint()
    dealt = dealt.withColumn("_part", F.shiftright("_at", 33))
    before = (dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows"))
              .select("_part", "_before"))
    return (dealt.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit(_IN_PARTITION)))
            .drop("_at", "_part", "_before"))
