"""How much of each source a training mix takes, to come near target weights.

The mix is made of equal-token blocks. Blocks are awarded by Sainte-Laguë's rule: a source
with target t that already has s blocks bids t / (2 s + 1), and each block goes to the highest
bid. Cutting the awards into shards gives every shard integer quotas that keep the weights.
Within a source, documents stand in a seeded order as one stream of tokens, repeated if the
source is small; its blocks are taken from the front of that stream.

All of it is DataFrame work; only a few sums over sources reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racefold.llm.common import numbered, word_count
from racefold.sources.tables import read

BLOCK_TOKENS = 16
SHARDS = 64
MOST_REPEATS = 3
SEED = 7
# Slices of a source's seeded order; running sums go over slices first, then within each.
SLICES = 1024


def source_targets(sized: DataFrame, weights: Column, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, weight, target) from documents with their source and size.

    ``weights`` may use ``place``, the source's position from 0 in code-point order, null last.
    Targets share all sizes by weight; none exceeds ``most_repeats`` times its source's size,
    and what that cuts off is shared again among the others.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    ordered = numbered(sizes.withColumn("_absent", F.col("source").isNull()), "_absent", "source", name="place")
    sources = (ordered.withColumn("weight", weights.cast("double"))
               .withColumn("most", F.col("source_size") * most_repeats)
               .select("source", "source_size", "weight", "most")).checkpoint()
    # Targets are min(most, level * weight); raise the level until no more sources hit their bound.
    level, bounded = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        total, taken, weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count(F.when(full, 1))).first()
        if count == bounded or not weight:
            break
        level, bounded = (total - taken) / weight, count
    return sources.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))).drop("most")


def shard_quotas(targets: DataFrame, tokens: int = BLOCK_TOKENS, shards: int = SHARDS) -> DataFrame:
    """(shard, source, blocks): whole blocks of each source in each shard, by highest bids.

    The number of blocks after shard h is fixed, and so is how many each source has won by
    then. All but a few of those wins are certain from the size of the bids, so only bids near
    the margin are listed and ranked: fewer than three per source and shard.
    """
    total, count = targets.filter("target > 0").agg(F.sum("target"), F.count(F.lit(1))).first()
    if not count:
        return targets.select(F.lit(0).alias("shard"), "source", F.lit(0).cast("long").alias("blocks")).limit(0)
    blocks = max(1, round(total / tokens))
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda h: F.struct(
        h.alias("shard"), F.floor(h.cast("long") * F.lit(blocks) / F.lit(shards)).cast("long").alias("end")))
    won = lambda inverse: F.greatest(F.floor((F.col("target") * inverse + 1) / 2), F.lit(0)).cast("long")
    sure = (targets.filter("target > 0").select("source", "target", F.explode(ends).alias("e"))
            .select("source", "target", "e.shard", "e.end")
            .withColumn("sure", won((2 * F.col("end") - count) / F.lit(total)))
            .withColumn("likely", won((2 * F.col("end") + count) / F.lit(total)) + 1))
    left = sure.groupBy("shard").agg((F.first("end") - F.sum("sure")).alias("left"))
    bids = (sure.select("shard", "source", F.explode(F.sequence("sure", "likely")).alias("had"), "target")
            .withColumn("bid", F.col("target") / (2 * F.col("had") + 1)))
    rank = F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("bid"), F.col("source").asc_nulls_last()))
    extra = (bids.withColumn("rank", rank).join(left, "shard").filter("rank <= left")
             .groupBy("shard", "source").agg(F.count(F.lit(1)).alias("extra")))
    upto = (sure.join(extra.withColumnRenamed("shard", "_shard").withColumnRenamed("source", "_source"),
                      (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("shard", "source", (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("upto")))
    before = F.lag("upto", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return upto.select((F.col("shard") - 1).alias("shard"), "source", (F.col("upto") - before).alias("blocks"))


def mix(sized: DataFrame, weights: Column, key: str = "doc_id", tokens: int = BLOCK_TOKENS, seed: int = SEED,
        most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with ``source`` and ``size``.

    ``taken`` counts the document's tokens in the mix: whole passes over its source, plus what
    a last pass reaches. The order within a source depends on the seed and the key alone.
    Rows without tokens take part with 0; a null source is a source of its own.
    """
    targets = source_targets(sized, weights, most_repeats)
    quotas = (shard_quotas(targets, tokens).groupBy("source").agg(F.sum("blocks").alias("blocks"))
              .withColumnRenamed("source", "_source"))
    plan = (targets.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target",
                    F.least(F.coalesce("blocks", F.lit(0)) * tokens, F.col("source_size") * most_repeats).alias("_quota")))
    drawn = F.xxhash64(F.lit(seed), F.col(key))
    dealt = sized.withColumn("_draw", drawn).withColumn("_slice", F.pmod("_draw", F.lit(SLICES)))
    slices = dealt.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
    ahead = (slices.withColumn("_ahead", F.sum("_sum").over(Window.partitionBy("source").orderBy("_slice")) - F.col("_sum"))
             .join(plan, F.col("source").eqNullSafe(F.col("_source")))
             .select("_source", F.col("_slice").alias("_slice2"), "_ahead", "source_size", "target", "_quota"))
    within = Window.partitionBy("source", "_slice").orderBy("_draw", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("_ahead") + F.col("_within")
    passes = F.expr("_quota div greatest(source_size, 1)")
    last = F.col("_quota") % F.greatest("source_size", F.lit(1))
    return (dealt.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(ahead, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_slice2")))
            .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last - at))).cast("long"))
            .drop("_draw", "_slice", "_slice2", "_source", "_within", "_ahead", "_quota"))


def rising_weights() -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... over the sources in code-point order."""
    return F.col("place") % 3 + 1


def document_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes from each, its sources weighing 1, 2, 3 in turn."""
    sized = read(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized, rising_weights()).select("doc_id", "size", "source_size", "target", "taken", "source")
