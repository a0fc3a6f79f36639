"""Spelling variants: words that differ from another one by a single character.

Candidates come from signatures by partition and enumeration. The letters of a word, repeats
numbered, are a set; one changed character changes at most two members of it. The members are dealt
to four parts, so at least two parts of two such words are equal, and every pair of parts is a
signature. Besides, a single change leaves the first characters or the last ones of a word as they
were, so a signature also names one of the two ends; words made of the same few syllables would
otherwise share most of their letters. Words with an equal signature are compared exactly.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racefold.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_CHARS = 7
LEAST_TIMES = 2
# A word is taken as misspelt if a near one is at least this many times as frequent.
TIMES_AS_OFTEN = 10

# A changed character takes one letter out of the set and puts one in.
MOST_CHANGED = 2
PARTS = MOST_CHANGED + 2


def count_words(texts: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS,
                least_times: int = LEAST_TIMES) -> DataFrame:
    """(word, n) of every word of the texts that is long and frequent enough.

    A word is a run of letters as long as it goes; A to Z count as a to z. Null texts have none.
    """
    # Only runs of the least length are matched, and each from its first letter on.
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    # Counting before folding the case leaves few words to fold.
    spelt = texts.select(F.explode(runs).alias("spelt")).groupBy("spelt").count()
    return (spelt.groupBy(F.translate("spelt", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
            .filter(F.col("n") >= least_times))


def letter_set(word: Column) -> Column:
    """Members of a word's letter set as hashes: the first a, the second a, and so on for each letter."""
    def times(letter):
        return F.length(word) - F.length(F.replace(word, letter, F.lit("")))

    return F.flatten(F.transform(F.array_distinct(F.split(word, "")), lambda letter: F.transform(
        F.sequence(F.lit(1), times(letter)), lambda number: F.xxhash64(letter, number))))


def _xor(members: Column, fold) -> Column:
    return F.aggregate(members, F.lit(0).cast("long"), lambda total, m: total.bitwiseXOR(fold(m)))


def signatures(words: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(signature, word, n, bits) for every signature of every word.

    ``bits`` is the letter set folded to 64 bits: sets that differ in k members differ in at
    most k of them.
    """
    members = words.withColumn("members", letter_set(F.col("word")))
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: _xor(
        F.filter("members", lambda m: F.pmod(m, F.lit(PARTS)) == part), lambda m: m))
    bits = _xor(F.col("members"), lambda m: F.call_function("shiftleft", F.lit(1).cast("long"),
                                                            F.pmod(F.shiftright(m, 8), F.lit(64)).cast("int")))
    folded = members.select("word", "n", bits.alias("bits"), parts.alias("parts"))
    # A change after the first ``head`` characters spares them; an earlier one spares the last ``tail``.
    head = (least_chars - 1) // 2
    tail = least_chars - head
    ends = (F.concat(F.lit("<"), F.substring("word", 1, head)), F.concat(F.lit(">"), F.expr(f"right(word, {tail})")))
    made = F.array(*[F.xxhash64(F.lit(number), end, F.col("parts")[a], F.col("parts")[b])
                     for number, (a, b) in enumerate(itertools.combinations(range(PARTS), PARTS - MOST_CHANGED))
                     for end in ends])
    return folded.select(F.explode(made).alias("signature"), "word", "n", "bits")


def near_words(words: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(word, near, near_n) for every two of the words that differ by one inserted, deleted or replaced character."""
    signed = signatures(words, least_chars)
    a, b = signed.alias("a"), signed.alias("b")
    alike = ((F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
             & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MOST_CHANGED)
             & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return a.join(b, alike).select(F.explode(both).alias("p")).select("p.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the form reached by going on from form to form.

    A form is always more frequent than its word, so no chain comes back. Each round doubles
    the steps taken, and the number of rounds follows from the longest chain.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(texts: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts with its frequency ``n`` and the more frequent word it is a variant of.

    ``n_near`` counts the words one character away. ``form`` is the most frequent of them (ties:
    the first by code point) if it is ten times as frequent, else null; ``form_n`` is its frequency.
    ``root`` is the last form in a row of them, the word itself without one. Only ``text`` is read
    of the rows, so repeated rows count again and other columns don't matter; without words of
    seven letters the result is empty.
    """
    checkpoint_dir(texts.sparkSession)
    words = count_words(texts, text).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    often = -F.col("best.order") >= TIMES_AS_OFTEN * F.col("n")
    marked = (words.join(nearest, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.order")).alias("form_n"))
              .checkpoint())
    roots = last_forms(marked.filter("form IS NOT NULL"))
    return (marked.join(roots, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
