"""Nearest vectors by cosine, through a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is likely a neighbour too, so every
node repeatedly introduces the nodes linked to it to each other, and each keeps its nearest.
A query then walks the graph greedily: from the nodes at hand to their neighbours, keeping the
best, until none of them improves.

Equal vectors are one node, so that a vector repeated any number of times fills no neighbour
list; its rows come back when results are listed. A node with many links introduces them in
bounded groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, FloatType

from racefold.llm.common import key_runs
from racefold.session import stored
from racefold.sources.tables import read

LINKS = 16
GROUP = 64
# The graph starts from nearest rows within blocks of so many rows, dealt in so many random ways.
BLOCK = 2048
DEALS = 16
# Rounds stop once fewer than this share of all links change.
SETTLED = 0.02
# Nodes that a walk keeps, whatever the size of the graph: a query's work is bounded by it.
BEAM = 100
# Up to so many nodes DEALS are enough; beyond, they grow with the square root of the number.
SMALL = 10_000


def _usable(vector: Column) -> Column:
    """True for a vector with finite, non-null components that are not all zero."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, wrong) & F.exists(vector, lambda x: x != 0)


def _best(df: DataFrame, node: str, score: str, other: str, most: int) -> DataFrame:
    """Rows with the greatest scores per node, ties to the lesser other node."""
    place = F.row_number().over(Window.partitionBy(node).orderBy(F.desc(score), other))
    return df.withColumn("_place", place).filter(F.col("_place") <= most).drop("_place")


def _near_in_rows(nodes: np.ndarray, vectors: np.ndarray, floors: np.ndarray | None, most: int):
    """The nearest other rows of each row: (node, other, similarity), only those above the row's floor."""
    likeness = vectors @ vectors.T
    np.fill_diagonal(likeness, -2)
    most = min(most, len(nodes) - 1)
    top = np.argpartition(-likeness, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(likeness, top, axis=1)
    keep = found > (-1.5 if floors is None else floors[:, None])
    rows = np.broadcast_to(np.arange(len(nodes))[:, None], top.shape)[keep]
    return nodes[rows], nodes[top[keep]], found[keep]


def _rows(codes) -> np.ndarray:
    """Unit vectors from their codes."""
    return np.frombuffer(b"".join(codes), np.float16).reshape(len(codes), -1).astype(np.float32)


@F.pandas_udf(BinaryType())
def unit_code(vector: pd.Series) -> pd.Series:
    """A vector of length one in half precision, as bytes: enough to find what is near."""
    rows = np.stack(list(vector)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return pd.Series([r.tobytes() for r in rows.astype(np.float16)])


@F.pandas_udf(FloatType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(np.einsum("ij,ij->i", _rows(a), _rows(b)))


LINK_SCHEMA = "node long, other long, likeness float"


def _link_batch(parts) -> pa.RecordBatch:
    node, other, likeness = (np.concatenate(c) for c in zip(*parts))
    return pa.RecordBatch.from_pydict({"node": node, "other": other, "likeness": likeness.astype(np.float32)})


def growth(nodes: int) -> float:
    """How many times the deals of a small graph one of so many nodes needs."""
    return max(1.0, nodes / SMALL) ** 0.5


def first_links(nodes: DataFrame, links: int, deals: int = DEALS) -> DataFrame:
    """A start for the graph: nearest rows within blocks that random directions put together."""
    @F.pandas_udf("array<int>")
    def sides(code: pd.Series) -> pd.Series:
        rows = _rows(code)
        directions = np.random.default_rng(0).standard_normal((rows.shape[1], deals * 16)).astype(np.float32)
        signs = (rows @ directions > 0).reshape(len(rows), deals, 16)
        return pd.Series(list((signs @ (1 << np.arange(15, -1, -1))).astype(np.int32)))

    def compare(batches):
        for batch in batches:
            deal, node, code = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            parts = []
            for one in np.split(np.arange(len(deal)), np.flatnonzero(deal[1:] != deal[:-1]) + 1):
                for rows in np.array_split(one, -(-len(one) // BLOCK)):
                    if len(rows) > 1:
                        parts.append(_near_in_rows(node[rows], _rows(code[rows]), None, links // 2))
            if parts:
                yield _link_batch(parts)

    found = (nodes.select("node", "code", F.posexplode(sides("code")).alias("deal", "side"))
             .repartitionByRange("deal", "side", "node").sortWithinPartitions("deal", "side", "node")
             .select("deal", "node", "code").mapInArrow(compare, LINK_SCHEMA))
    return _best(found.groupBy("node", "other").agg(F.max("likeness").alias("likeness")), "node", "likeness", "other", links)


def neighbour_graph(nodes: DataFrame, links: int = LINKS, settled: float = SETTLED, deals: int = DEALS) -> DataFrame:
    """(node, other, likeness): the nearest nodes of each, from distinct vectors as (node, code)."""
    graph = stored(first_links(nodes, links, deals))

    def introduce(batches):
        parts, rows = [], 0
        for _, _, node, floor, code in key_runs(batches, 2):
            if len(node) > 1:
                parts.append(_near_in_rows(node, _rows(code), floor, links))
                rows += len(parts[-1][0])
            if rows > 50_000:
                yield _link_batch(parts)
                parts, rows = [], 0
        if parts:
            yield _link_batch(parts)

    while True:
        # Each node hosts all nodes linked to or from it, in groups of bounded size.
        floors = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= links, F.min("likeness")).otherwise(-1.5).cast("float").alias("floor"))
        linked = graph.select(F.col("node").alias("host"), F.col("other").alias("node")).union(
            graph.select(F.col("other").alias("host"), "node")).distinct()
        groups = linked.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups"))
        guests = (linked.join(groups, "host").select("host", F.pmod(F.xxhash64("node"), F.col("groups")).cast("int").alias("part"), "node")
                  .join(nodes.select("node", "code").join(floors, "node", "left"), "node")
                  .select("host", "part", "node", F.coalesce("floor", F.lit(-1.5).cast("float")).alias("floor"), "code"))
        met = guests.repartition("host", "part").sortWithinPartitions("host", "part").mapInArrow(introduce, LINK_SCHEMA)
        merged = (graph.withColumn("old", F.lit(1)).unionByName(met.withColumn("old", F.lit(0)))
                  .groupBy("node", "other").agg(F.max("likeness").alias("likeness"), F.max("old").alias("old")))
        grown = stored(_best(merged, "node", "likeness", "other", links))
        total, new = grown.agg(F.count(F.lit(1)), F.sum(1 - F.col("old"))).first()
        graph = grown.drop("old")
        if not total or new <= settled * total:
            return graph


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query, node, likeness): the best nodes found for each query, given as (query, start, code).

    ``start`` is the node where the walk begins. All queries take a step together; the walk
    ends when no query gains a node.
    """
    asked = queries.select("query", F.col("code").alias("wanted"))
    codes = nodes.select("node", "code")

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(codes, "node").join(asked, "query").select(
            "query", "node", likeness("wanted", "code").alias("likeness"), F.lit(True).alias("fresh"))

    found = stored(scored(queries.select("query", F.col("start").alias("node"))))
    while True:
        steps = (found.filter("fresh").select("query", "node").join(graph.select("node", "other"), "node")
                 .select("query", F.col("other").alias("node")).distinct()
                 .join(found.select("query", "node"), ["query", "node"], "left_anti"))
        grown = stored(_best(found.withColumn("fresh", F.lit(False)).unionByName(scored(steps)),
                             "query", "likeness", "node", beam))
        if not grown.filter("fresh").limit(1).count():
            return grown.drop("fresh")
        found = grown


def nearest_vectors(df: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The k nearest other rows of each row that meets ``queries``: (query_id, rank, vec_id, score).

    Ranks start at 1, nearest first, ties to the lesser id. Vectors that are null or zero, or
    hold null or non-finite components, take no part; nor do rows with a null id. With fewer
    than k candidates all are returned; an empty table gives an empty result.
    """
    rows = df.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter(F.col(key).isNotNull() & _usable(F.col(vector)))
    nodes = stored(rows.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector", unit_code("vector").alias("code")))
    placed = stored(rows.join(nodes, "vector").select("id", "node"))
    # Of equal vectors only the least k + 1 ids can be among a query's nearest.
    members = _best(placed.withColumn("_even", F.lit(0)), "node", "_even", "id", k + 1).drop("_even")
    asked = placed.filter(queries).select(F.col("id").alias("query"), F.col("node").alias("start"))
    starts = asked.select("start").distinct().join(nodes.withColumnRenamed("node", "start"), "start")
    graph = neighbour_graph(nodes, deals=round(DEALS * growth(nodes.count())))
    found = search_graph(graph, nodes, starts.withColumn("query", F.col("start")))
    # Half precision finds the nearest; the original vectors rank them.
    exact = (_best(found, "query", "likeness", "node", 4 * (k + 1)).select(F.col("query").alias("start"), "node")
             .join(nodes.select("node", "vector"), "node").join(starts.select("start", F.col("vector").alias("wanted")), "start")
             .select("start", "node", cosine("wanted", "vector").alias("score")))
    listed = (_best(exact, "start", "score", "node", k + 1).join(members, "node")
              .join(asked, "start").filter("id <> query"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (listed.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score"))


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth one."""
    return nearest_vectors(read(spark, base, "embeddings"), F.col("id") % 50 == 0)
