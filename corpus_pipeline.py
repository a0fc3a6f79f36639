"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenised.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.llm import byte_bpe, passages, quality, simhash, source_mix
from racefold.llm.common import word_count
from racefold.session import checkpoint_dir, ensure_session, scratch_path
from racefold.sources.tables import table_path


def passing_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    ensure_session(spark)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.rule_ledger(rows, "row").filter(quality.passes(quality.STANDARD)).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every near-duplicate group; one without an id only where none has one."""
    ensure_session(spark)
    checkpoint_dir(spark)
    # Ids can be null or repeated, so rows are numbered; stored once, a row keeps its number whatever is computed again.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = simhash.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component").agg(least.alias("least")).select(F.col("least._row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    ensure_session(spark)
    return passages.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the shares their sources should have, one row for each time a document is taken.

    Only the last document a source takes can be taken in part; it is rounded to whole ones.
    """
    ensure_session(spark)
    sized = docs.withColumn("size", word_count(F.col("text")))
    taken = source_mix.mix(sized, source_mix.rising_weights())
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return taken.filter(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ensure_session(spark)
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", passing_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokenised corpus."""
    ensure_session(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
