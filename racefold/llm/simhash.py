"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the text's
word shingles, so texts that share most shingles differ in few bits. Pairs within a distance
are found by a generalised pigeonhole: the bits are cut into parts, each part gets a threshold
of its own, and the thresholds add up so that any two fingerprints within the distance agree
within the threshold in at least one part. Correlated bits go to one part, and thresholds are
set by dynamic programming on how many candidates each would give.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.llm.common import key_runs, per_text
from racefold.operators.components import connected_components
from racefold.session import checkpoint_dir
from racefold.sources.tables import read

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# A bucket of more fingerprints than this is linked through shared midpoints instead of being compared.
CROWD = 256


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words, ASCII letters in lower case, repeats included.

    A text of fewer words gives one hash of all of them, a text without words gives none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) <= words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), SEED)], np.uint64)
    runs = map(b" ".join, zip(*(itertools.islice(found, i, None) for i in range(words))))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, itertools.repeat(SEED)), np.uint64, len(found) - words + 1)


def majority_bits(hashes: np.ndarray) -> int:
    """Fingerprint as a signed 64-bit integer: bits set in more than half of the hashes."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, code) per row of ``df``: the fingerprint of its whole text."""
    return per_text(df, key, text, "code long",
                    lambda: lambda texts: [[majority_bits(shingle_hashes(t, shingle_words)) for t in texts]])


def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of codes, and how many have bits i and j set, over all codes (64 x 64)."""
    def count(batches):
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 1 << 14):
                part = np.ascontiguousarray(values[at:at + (1 << 14)])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
                rows += len(part)
        cells = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "rows": cells})

    sums = codes.select("code").mapInArrow(count, "cell long, rows double").groupBy("cell").agg(F.sum("rows"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, rows in sums.collect():
        cells[cell] = rows
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of near equal size, each bit next to those it goes with most."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(linked, 0)
    free, out = set(range(BITS)), []
    for p in range(parts):
        size = len(free) // (parts - p)
        first = max(free, key=lambda b: (linked[b, sorted(free)].sum(), -b))
        part = [first]
        free.remove(first)
        while len(part) < size:
            best = max(free, key=lambda b: (linked[b, part].sum(), -b))
            part.append(best)
            free.remove(best)
        out.append(sorted(part))
    return out


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds (-1: part unused) that add up to ``total`` at the least summed cost.

    ``costs[i][t + 1]`` is the cost of threshold t in part i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(part, start=-1):
                option = (cost + extra, chosen + [t])
                if spent + t not in grown or option < grown[spent + t]:
                    grown[spent + t] = option
        best = grown
    return best[total][1]


def _mask(bits) -> int:
    """Bits as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    return [_mask(c) for k in range(most + 1) for c in itertools.combinations(bits, k)]


def plan_parts(codes: DataFrame, max_distance: int) -> list[tuple[int, list[int], int]]:
    """(mask, bits, threshold) of each part that takes part in the search."""
    rows, both = bit_statistics(codes)
    parts = correlated_parts(rows, both, max_distance + 1)
    masks = [_mask(p) for p in parts]
    values = codes.select(F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "value"))
    met = {r["part"]: float(r["pairs"]) for r in values.groupBy("part", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
           .groupBy("part").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).collect()}
    share = np.diag(both) / max(rows, 1)
    costs = []
    for i, part in enumerate(parts):
        # Chance that two codes differ in k bits of the part, taking bits as independent;
        # the counted pairs that agree in the whole part set the scale.
        chance = np.array([1.0])
        for b in part:
            differ = 2 * share[b] * (1 - share[b])
            chance = np.convolve(chance, [1 - differ, differ])
        scale = met.get(i, 0.0) / max(chance[0], 1e-300)
        costs.append([0.0] + [rows * sum(math.comb(len(part), k) for k in range(t + 1)) + scale * chance[:t + 1].sum()
                              for t in range(max_distance + 1)])
    thresholds = allocate_thresholds(costs, max_distance - len(parts) + 1)
    return [(m, p, t) for m, p, t in zip(masks, parts, thresholds) if t >= 0]


def _bucket_links(max_distance: int):
    """Links within sorted buckets of (part, value, code): each code to the least code it hangs together with."""
    def link(batches):
        for part, value, code in key_runs(batches, 2):
            code = np.unique(code)
            if len(code) < 2:
                continue
            near = np.bitwise_count((code[:, None] ^ code[None, :]).view(np.uint64)) <= max_distance
            if near.sum() == len(code):
                continue
            least = np.arange(len(code))
            while True:
                lower = np.where(near, least[None, :], len(code)).min(axis=1)
                if (lower == least).all():
                    break
                least = lower
            moved = np.flatnonzero(least != np.arange(len(code)))
            yield pa.RecordBatch.from_pydict({"src": code[least[moved]], "dst": code[moved]})

    return link


def _midpoint_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links among codes that all lie close: two codes within the distance share a midpoint.

    Every code names the points within half the distance. A point has a bounded number of
    codes that near, however many codes there are, so no group grows with the data.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    every = list(range(BITS))
    reach = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(bin(m & (2**64 - 1)).count("1") <= near).alias("close"))
                      for m in _flips(every, far)])
    named = codes.select("code", F.explode(reach).alias("flip")).select(
        F.col("code").bitwiseXOR(F.col("flip.m")).alias("point"), "code", F.col("flip.close").alias("close"))
    hubs = (named.groupBy("point").agg(F.min(F.when(F.col("close"), F.col("code"))).alias("src"),
                                       F.collect_set("code").alias("codes"))
            .filter(F.col("src").isNotNull() & (F.size("codes") > 1)))
    return hubs.select("src", F.explode("codes").alias("dst")).filter("src <> dst").distinct()


def code_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) between distinct codes, enough to connect any two within the distance.

    Crowded buckets are never compared pair by pair: their codes are linked through midpoints.
    """
    parts = plan_parts(codes, max_distance)
    probes = F.array(*[F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("value"))
                       for i, (mask, bits, threshold) in enumerate(parts) for flip in _flips(bits, threshold)])
    probed = codes.select("code", F.explode(probes).alias("p")).select("p.part", "p.value", "code")
    sizes = probed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("codes")).filter("codes > 1")
    met = probed.join(sizes, ["part", "value"])
    compared = (met.filter(F.col("codes") <= CROWD).select("part", "value", "code")
                .repartition("part", "value").sortWithinPartitions("part", "value")
                .mapInArrow(_bucket_links(max_distance), "src long, dst long"))
    crowded = met.filter(F.col("codes") > CROWD).select("code").distinct()
    return compared.unionByName(_midpoint_links(crowded, max_distance)).distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, code, component) per row: its fingerprint and the least key it is linked to, over any number of steps.

    Equal texts share a fingerprint and so a component, as do texts without words, whose
    fingerprint is zero. Rows with a null key are grouped but never name a group.
    """
    checkpoint_dir(df.sparkSession)
    marked = fingerprints(df, key, text, shingle_words).checkpoint()
    codes = marked.groupBy("code").agg(F.min(key).alias("first")).checkpoint()
    linked = connected_components(code_links(codes.select("code"), max_distance))
    named = codes.join(linked.select(F.col("node").alias("code"), F.col("component").alias("root")), "code", "left") \
        .withColumn("root", F.coalesce("root", "code"))
    least = named.groupBy("root").agg(F.min("first").alias("component"))
    groups = named.join(least, "root").select("code", "component")
    return marked.join(groups, "code").select(key, "code", "component")


def document_near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits apart at most."""
    found = near_duplicates(read(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
