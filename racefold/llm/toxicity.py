"""Toxicity of texts, learnt from confirmed toxic ones and unlabelled text.

Few toxic texts are ever labelled, and most unlabelled text is clean but not all. Training
takes labelled toxic texts as positives and any text as unlabelled, and minimises the
non-negative risk for such data: with class prior p, the risk on clean text is what the
unlabelled texts show less the share p that is toxic, and it may not fall below zero.

Features are words and runs of characters within words, so that made-up compounds of an
insult are recognised. Training uses bounded samples; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.llm.common import per_text
from racefold.sources.tables import read

# Most texts to learn from, toxic and unlabelled.
TOXIC_SAMPLE = 4_000
UNLABELLED_SAMPLE = 12_000
# Features are hashed to this many slots, of which the most telling are kept.
SLOTS = 1 << 20
FEATURES = 4_096
LEAST_TEXTS = 5
TIMES_AS_OFTEN = 1.5
LEAST_Z = 3
RUN_CHARS = (4, 5)
THRESHOLD = 0.3
KNOWN_WORDS = 200_000

# ASCII letters in lower case; digits and bytes beyond ASCII as they are; all else a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "surrogatepass").translate(FOLD).split())


@lru_cache(maxsize=KNOWN_WORDS // 4)
def word_slots(word: bytes) -> frozenset[int]:
    """Slots of a word: the word itself and its runs of characters, the word's ends marked."""
    marked = b"^" + word + b"$"
    parts = {marked} | {marked[i:i + n] for n in RUN_CHARS for i in range(len(marked) - n + 1)}
    return frozenset(xxhash.xxh32_intdigest(p) % SLOTS for p in parts)


@dataclass(frozen=True)
class Model:
    """Weights by slot, and a bias; a text scores the logistic of the summed weights of its distinct words."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        weights = dict(zip(self.slots.tolist(), self.weights.tolist()))
        known: dict[bytes, float] = {}

        def weight(word: bytes) -> float:
            if word not in known:
                known[word] = sum(weights.get(s, 0.0) for s in word_slots(word)) if weights else 0.0
            return known[word]

        def score(texts: list[str | None]) -> list[list[float]]:
            if len(known) > KNOWN_WORDS:
                known.clear()
            sums = np.array([sum(sorted(map(weight, distinct_words(t)))) for t in texts])
            return [(1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))).tolist()]

        return score


def train(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, toxic: np.ndarray, features: int, prior: float,
          steps: int = 400, rate: float = 0.05, decay: float = 2e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier by non-negative positive-unlabelled risk.

    ``rows``, ``columns`` and ``counts`` list the non-zero features of the texts; ``toxic``
    tells the positives among the texts, the rest are unlabelled.
    """
    texts = len(toxic)
    weights, bias = np.zeros(features), float(np.log(prior / (1 - prior)))
    moment, spread = np.zeros(features + 1), np.zeros(features + 1)
    positives, unlabelled = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, counts * weights[columns], texts) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_clean = np.logaddexp(0, margin)
        clean_risk = loss_clean[~toxic].sum() / unlabelled - prior * loss_clean[toxic].sum() / positives
        on_clean = np.where(toxic, -prior * chance / positives, chance / unlabelled)
        if clean_risk >= 0:
            slope = on_clean + np.where(toxic, prior * (chance - 1) / positives, 0)
        else:
            slope = -on_clean
        gradient = np.append(np.bincount(columns, counts * slope[rows], features) + decay * weights, slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, float(bias)


def _slot_counts(batches):
    """Texts that have each slot, toxic and unlabelled ones apart."""
    totals = np.zeros((2, SLOTS), np.int32)
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            slots = set().union(*map(word_slots, distinct_words(text)))
            totals[int(toxic), np.fromiter(slots, np.int64, len(slots))] += 1
    seen = np.flatnonzero(totals.sum(axis=0))
    yield pa.RecordBatch.from_pydict({"slot": seen, "toxic": totals[1, seen].astype(np.int64),
                                      "other": totals[0, seen].astype(np.int64)})


def learn(texts: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id") -> Model:
    """Fit a model on texts whose rows, and whose labels, meet the condition ``usable``.

    The class prior is the share of toxic rows among usable labels. Without toxic texts, or
    without telling features, the model gives the prior for every text.
    """
    marked = labels.filter(usable & F.col("toxic").isNotNull()).select(key, "toxic")
    total, positives = marked.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    prior = min(max((positives or 0) / max(total, 1), 1e-3), 0.5)
    nothing = Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not positives:
        return nothing
    draw = F.xxhash64(F.lit(1), F.col(key))
    chosen = (marked.filter("toxic = 1").select(key).orderBy(draw, key).limit(TOXIC_SAMPLE).withColumn("toxic", F.lit(1))
              .unionByName(texts.filter(usable).select(key).orderBy(draw, key).limit(UNLABELLED_SAMPLE).withColumn("toxic", F.lit(0))))
    sample = texts.select(key, "text").join(F.broadcast(chosen), key).repartition(key).select("toxic", "text").checkpoint()
    n_toxic, n_other = (sample.filter(f"toxic = {t}").count() for t in (1, 0))
    if not n_toxic or not n_other:
        return nothing
    # Keep slots that toxic texts have far more often than others, by the z-score of the two shares.
    seen = sample.mapInArrow(_slot_counts, "slot long, toxic long, other long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    a, b = F.col("toxic") / n_toxic, F.col("other") / n_other
    telling = (seen.filter((F.col("toxic") >= LEAST_TEXTS) & (a > TIMES_AS_OFTEN * b))
               .withColumn("z", (a - b) / F.sqrt(a * (1 - a) / n_toxic + (b + 1 / n_other) / n_other))
               .filter(F.col("z") > LEAST_Z).orderBy(F.desc("z"), "slot").limit(FEATURES).select("slot"))
    slots = np.array(sorted(r["slot"] for r in telling.collect()), np.int64)
    if not len(slots):
        return nothing

    def features(batches):
        place = {s: i for i, s in enumerate(slots.tolist())}
        for batch in batches:
            toxic, found = batch.column(0).to_pylist(), []
            for text in batch.column(1).to_pylist():
                found.append([place[s] for w in distinct_words(text) for s in word_slots(w) if s in place])
            yield pa.RecordBatch.from_pydict({"toxic": pa.array(toxic, pa.int32()), "found": pa.array(found, pa.list_(pa.int32()))})

    examples = sample.mapInArrow(features, "toxic int, found array<int>").collect()
    examples.sort(key=lambda r: (r["toxic"], r["found"]))
    rows = np.repeat(np.arange(len(examples)), [len(r["found"]) for r in examples])
    columns = np.fromiter((c for r in examples for c in r["found"]), np.int64, len(rows))
    weights, bias = train(rows, columns, np.ones(len(rows)), np.array([r["toxic"] == 1 for r in examples]), len(slots), prior)
    return Model(slots, weights, bias)


def score_texts(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) per row of ``df``; a null or empty text scores as one without any telling word."""
    return per_text(df, key, text, "score double", model.scorer)


def document_toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out quarter.

    A document is held out if the CRC-32 of its id, as text, leaves 2 when divided by 4.
    """
    documents = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(documents, read(spark, base, "labels"), ~held_out)
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
