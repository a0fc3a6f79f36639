"""Quality rules kept as a ledger of bits, and policies decided over it.

Measuring texts is the costly part, so each text is read once: the ledger stores what was
measured and one bit per failed rule. A policy is a versioned set of rules. Applying one, or
asking what each rule alone costs it, only touches the ledger's bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.llm.common import per_text
from racefold.sources.tables import read

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

# One bit per rule, in this order; a condition says when a text fails it. New rules go last,
# so that stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "shouting": "2 * n_upper_words > n_words",
    "stutter": "10 * n_stutter_words > 3 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a text that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words",
            "n_stutter_words")


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words lying in a window of ``width`` (a power of two) words that the text has twice or more.

    Windows are compared exactly: words are numbered, then pairs of numbers, then pairs of
    pairs. As soon as no run repeats, no longer one can.
    """
    if len(words) < width + 1:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span = 1
    while span < width:
        keys = runs[:-span] * (int(runs.max()) + 1) + runs[span:]
        found, runs, counts = np.unique(keys, return_inverse=True, return_counts=True)
        if len(found) == len(keys):
            return 0
        span *= 2
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; a null text has none of anything."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    joined = b"".join(words)
    # UTF-8 continuation bytes are those from 0x80 to 0xBF; every other byte starts a character.
    chars = len(joined) - int((np.frombuffer(joined, np.uint8) & 0xC0 == 0x80).sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), chars, sum(joined.count(bytes([s])) for s in SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated_window_words(words), sum(w.isupper() and len(w) > 1 for w in words),
            sum(map(eq, words, words[1:])))


def rule_ledger(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key, its measures and ``failures``, the bits of the rules it fails.

    A null or empty text fails ``few_words`` alone. Repeated rows get equal ledger rows, and
    other columns of ``df`` are not carried along.
    """
    measured = per_text(df, key, text, ", ".join(f"{m} long" for m in MEASURES),
                        lambda: lambda texts: list(zip(*map(measure, texts))))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: Policy):
    """Condition on a ledger: the text fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that would stay if it alone were dropped.

    Texts are first counted per combination of bits, of which there are at most 2^rules.
    """
    seen = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits"))
            .agg(F.count(F.lit(1)).alias("texts")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in policy.rules])
    return (seen.select("bits", "texts", F.explode(rules).alias("r"))
            .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("texts")).otherwise(0)).alias("fail"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("fail_alone")))


def document_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Measure every document and decide it by the base policy and by the standard one."""
    ledger = rule_ledger(read(spark, base, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(STANDARD)).alias("kept"),
        "failures", F.lit(STANDARD.version).alias("policy"))
