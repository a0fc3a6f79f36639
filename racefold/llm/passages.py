"""Passages that repeat across documents, word for word or nearly.

Every run of five words is a seed. A seed met in several documents ties each of them to the
first, so a passage that many documents share costs one tie per document, not one per pair.
Parts of a passage may have different first documents. So runs of 43 words, chosen by their hash,
are tied to their first document as well, which finds exact passages however common their parts are.
Runs travel once, packed by the bucket in which they meet.
Neighbouring ties of two documents make up runs, which are chained in order, gaps costing by
their length; a Fenwick tree finds each run's best predecessor. Along a chain the texts are
then matched word by word, and the passages are read off the matched words.
"""

from __future__ import annotations

import re
from itertools import chain as chained
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.llm.common import SLICE_ROWS
from racefold.session import checkpoint_dir, stored
from racefold.sources.tables import read

SEED_WORDS = 5
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.8
# Tied words from which on two stretches are compared word by word.
LEAST_TIED = 8
# Cost of a word between two ties, against the worth of a tied word.
GAP_COST = 0.08
# Words beyond the outer ties that are compared.
MARGIN = 60
KNOWN_WORDS = 200_000
# Longer runs, of which one in every WINDOW neighbours is tied: any LEAST_WORDS words in a row hold one.
WINDOW = 8
LONG_WORDS = LEAST_WORDS - WINDOW + 1
# Bytes kept of a run's hash, besides its bucket, and of its place, whose highest bit marks long runs.
HASH_BYTES = 4
PLACE_BYTES = 4
LONG_MARK = 1 << 31
# Characters of text whose runs share a bucket, and runs that are looked up at a time.
BUCKET_CHARS = 4 << 20
CHUNK = 1 << 20
# Chains from later texts for which a text's words are cut at a time.
TOGETHER = 64
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


class WordNumbers(dict):
    """The numbers of words, worked out when a word is first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number


def word_numbers(text: str | None, known: WordNumbers) -> np.ndarray:
    """A 64-bit number for every word of a text, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def seeds(numbers: np.ndarray, width: int = SEED_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words, by first word."""
    runs = max(0, len(numbers) - width + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(width if runs else 0):
        mixed = (mixed ^ numbers[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _packed(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of numbers, all first bytes first: bytes that are mostly zero then compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)[:, :size].T.tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    wide = np.zeros((len(data) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return wide.view(np.int64).ravel()


def long_runs(short: np.ndarray) -> np.ndarray:
    """Hashes of all runs of LONG_WORDS words, from those of SEED_WORDS words."""
    runs = max(0, len(short) - LONG_WORDS + SEED_WORDS)
    mixed = np.zeros(runs, np.uint64)
    for at in [*range(0, LONG_WORDS - SEED_WORDS, SEED_WORDS), LONG_WORDS - SEED_WORDS]:
        mixed = (mixed ^ short[at:at + runs].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def least_of_windows(hashes: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Places of valid hashes that are the least of some ``width`` neighbours (a power of two)."""
    top = np.uint64(2**64 - 1)
    edge = np.full(width - 1, top)
    least = np.concatenate([edge, np.where(valid, hashes, top), edge])
    step = 1
    while step < width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    # A hash is the least of a window if the greatest of its windows' least values is its own.
    step = 1
    while step < width:
        least = np.maximum(least[:-step], least[step:])
        step *= 2
    return np.flatnonzero(valid & (least == hashes))


def _sown(buckets: int):
    """The runs of a slice of texts, a row holding those that fall into one bucket.

    All runs of SEED_WORDS words are sent. Of those of LONG_WORDS words one in every WINDOW
    neighbours suffices: equal stretches of LEAST_WORDS words choose the same one.
    """
    def sow(batches):
        known = WordNumbers()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                docs = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                numbers = [word_numbers(text, known) for text in part.column(1).to_pylist()]
                sizes = np.array(list(map(len, numbers)))
                owner = np.repeat(np.arange(len(docs)), sizes)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                short = seeds(np.concatenate(numbers)).view(np.uint64)
                long = long_runs(short)
                # Runs that reach into the next text don't count.
                own = np.flatnonzero(owner[:len(short)] == owner[len(owner) - len(short):])
                chosen = least_of_windows(long, owner[:len(long)] == owner[len(owner) - len(long):], WINDOW)
                run, starts = np.concatenate([short[own], long[chosen]]), np.concatenate([own, chosen])
                marked = place[starts]
                marked[len(own):] |= LONG_MARK
                bucket = (run >> np.uint64(8 * HASH_BYTES)) % np.uint64(buckets)
                order = np.argsort(bucket * np.uint64(len(docs)) + owner[starts].astype(np.uint64), kind="stable")
                run, marked, bucket, owner = run[order], marked[order], bucket[order], owner[starts][order]
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(run) else []
                rows = []
                for i, j in zip(cuts, [*cuts[1:], len(run)]):
                    here, counts = np.unique(owner[i:j], return_counts=True)
                    rows.append((int(bucket[i]), _packed(docs[here], 8), _packed(counts, PLACE_BYTES),
                                 _packed(run[i:j], HASH_BYTES), _packed(marked[i:j], PLACE_BYTES)))
                if rows:
                    bucket_column, *packed = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(bucket_column), *(pa.array(c, pa.binary()) for c in packed)],
                                                     names=["bucket", "docs", "counts", "hashes", "places"])

    return sow


def _first_ties(batches):
    """Ties of each text to an earlier one with the same run, from rows sorted by bucket.

    A task remembers one holder of every run in the bucket at hand, however many texts have it.
    """
    held, size, bucket = [], 0, None
    first = np.zeros((3, 0), np.int64)
    for batch in batches:
        for number, docs, counts, hashes, places in zip(*(c.to_pylist() for c in batch.columns)):
            if number != bucket or size > CHUNK:
                if held:
                    first, ties = _tie(np.concatenate([first, *held], axis=1))
                    yield from ties
                held, size = [], 0
                if number != bucket:
                    bucket, first = number, np.zeros((3, 0), np.int64)
            place = _unpacked(places, PLACE_BYTES)
            # The mark of long runs also tells their hashes from those of short ones.
            run = _unpacked(hashes, HASH_BYTES) | (place & LONG_MARK) << 8
            held.append(np.stack([run, np.repeat(_unpacked(docs, 8), _unpacked(counts, PLACE_BYTES)), place & ~LONG_MARK]))
            size += len(run)
    if held:
        yield from _tie(np.concatenate([first, *held], axis=1))[1]
    # Workers live on after their task; what they no longer use goes back.
    pa.default_memory_pool().release_unused()


def _tie(rows: np.ndarray) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """The first holder of each run among rows of (run, text, place), and the ties of all others to it."""
    order = np.argsort(rows[0])
    run = rows[0, order]
    same = run[1:] == run[:-1]
    # Most runs stand in one place only; the others alone are sorted by text and place.
    repeated = np.r_[False, same] | np.r_[same, False]
    alone = rows[:, order[~repeated]]
    rows = rows[:, order[repeated]]
    rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
    starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]]) if rows.size else np.zeros(0, np.int64)
    holder = np.repeat(starts, np.diff(np.r_[starts, rows.shape[1]]))
    tied = np.flatnonzero(rows[1] > rows[1, holder])
    out = []
    if len(tied):
        long = rows[0, tied] >= LONG_MARK << 8
        other, doc, place, there = rows[1, holder[tied]], rows[1, tied], rows[2, tied], rows[2, holder[tied]]
        order = np.lexsort((place, long, doc, other))
        other, doc, long, place, there = (c[order] for c in (other, doc, long, place, there))
        cuts = np.flatnonzero(np.r_[True, (other[1:] != other[:-1]) | (doc[1:] != doc[:-1]) | (long[1:] != long[:-1])])
        offsets = np.r_[cuts, len(order)].astype(np.int32)
        for at in range(0, len(cuts), 1 << 14):
            part = slice(at, at + (1 << 14))
            ends = pa.array(offsets[at:at + (1 << 14) + 1])
            lists = [pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in (place, there)]
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(other[cuts[part]]), pa.array(doc[cuts[part]]),
                 pa.array(np.where(long[cuts[part]], LONG_WORDS, SEED_WORDS).astype(np.int32)), *lists],
                names=["other", "doc", "width", "places", "theres"]))
    return np.concatenate([alone, rows[:, starts]], axis=1), out


def ties_to_first(texts: DataFrame) -> DataFrame:
    """(other, doc, width, places, theres): where a text has runs of words that ``other`` had before.

    Runs meet in buckets by their hash. Their number follows from the length of all texts, so that
    what a task remembers stays the same at every size. The few bytes kept of a hash can tie
    unequal runs now and then; the words are compared later.
    """
    letters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + letters // BUCKET_CHARS
    return (texts.mapInArrow(_sown(buckets), "bucket long, docs binary, counts binary, hashes binary, places binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_first_ties, "other long, doc long, width int, places array<int>, theres array<int>"))


def best_chains(a: np.ndarray, b: np.ndarray, worth: float | np.ndarray = SEED_WORDS, cost: float = GAP_COST) -> list[np.ndarray]:
    """Chains of ties between places ``a`` and ``b`` of two texts, as lists of tie numbers, both sides rising.

    A tie's score is its worth plus that of its best predecessor less the cost of the words
    between them on both sides, or its worth alone. With the cost split between the places,
    the best predecessor is the greatest value among lesser ``b``, which the tree keeps.
    """
    if len(a) == 1:
        return [np.zeros(1, np.int64)]
    order = np.lexsort((-b, a))
    ranks = np.unique(b, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(ranks.max()) + 1)
    score, before = np.zeros(len(a)), np.full(len(a), -1)
    sides, rank_of, worths = (a + b).tolist(), ranks.tolist(), np.broadcast_to(worth, len(a)).tolist()
    for i in order.tolist():
        best, at = (-np.inf, -1), rank_of[i] - 1
        while at > 0:
            if tree[at] > best:
                best = tree[at]
            at &= at - 1
        gain = best[0] - cost * sides[i]
        score[i] = worths[i] + max(0.0, gain)
        if gain > 0:
            before[i] = best[1]
        entry, at = (score[i] + cost * sides[i], i), rank_of[i]
        while at < len(tree):
            if entry > tree[at]:
                tree[at] = entry
            at += at & -at
    used, chains = np.zeros(len(a), bool), []
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def tied_runs(a: np.ndarray, b: np.ndarray, width: np.ndarray | int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of words that ties between places ``a`` and ``b`` make up together: (start in a, start in b, words)."""
    order = np.lexsort((a, a - b))
    a, b, ends = a[order], b[order], (a + width)[order]
    # Within one offset between the texts, a run goes on while the next tie starts inside it.
    apart = (a - b)[1:] != (a - b)[:-1]
    far = np.maximum.accumulate(ends + (np.r_[0, np.cumsum(apart)] << 32)) & 0xFFFFFFFF
    starts = np.flatnonzero(np.r_[True, apart | (a[1:] > far[:-1])])
    return a[starts], b[starts], far[np.r_[starts[1:], len(a)] - 1] - a[starts]


def _wide_pairs(batches):
    """Ties of each two texts, from rows sorted by them: (other, doc, places, places there, widths).

    Most texts meet in one common phrase alone. They are left out here, many at a time.
    """
    held = None
    for batch in chained(batches, [None]):
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
        if not rows:
            continue
        other, doc, width, counts = (c.to_numpy() for c in (*rows.columns[:3], pc.list_value_length(rows["places"])))
        places, theres = (pc.list_flatten(rows[name]).to_numpy() for name in ("places", "theres"))
        ends = np.cumsum(counts, dtype=np.int64)
        first, widths = ends - counts, np.repeat(width, counts)
        cuts = np.flatnonzero(np.r_[True, (other[1:] != other[:-1]) | (doc[1:] != doc[:-1])])
        # The places of a row rise.
        span = np.maximum.reduceat(places[ends - 1] + width, cuts) - np.minimum.reduceat(places[first], cuts)
        stops = np.r_[cuts[1:], len(other)]
        if batch is not None:
            # The last pair may go on in the next batch.
            held = rows.slice(cuts[-1]).to_batches()[0]
            span[-1] = 0
        for pair in np.flatnonzero(span >= LEAST_TIED).tolist():
            ties = slice(first[cuts[pair]], ends[stops[pair] - 1])
            yield int(other[cuts[pair]]), int(doc[cuts[pair]]), places[ties], theres[ties], widths[ties]


def _chain_rows(batches):
    """One row per chain with ties enough to matter: (doc, other, starts of its runs in both, their words)."""
    rows: list[tuple] = []
    for other, doc, places, theres, width in _wide_pairs(batches):
        a, b, size = tied_runs(places.astype(np.int64), theres.astype(np.int64), width)
        for links in best_chains(a, b, size):
            here, there, long = a[links], b[links], size[links]
            if long.sum() < LEAST_TIED:
                continue
            gaps = np.maximum(here[1:] - here[:-1], there[1:] - there[:-1]) - long[:-1]
            for part in np.split(np.arange(len(links)), np.flatnonzero(gaps > LEAST_WORDS) + 1):
                if long[part].sum() >= LEAST_TIED:
                    rows.append((doc, other, here[part].tolist(), there[part].tolist(), long[part].tolist()))
        if len(rows) > 1000:
            yield _chain_batch(rows)
            rows = []
    if rows:
        yield _chain_batch(rows)
    pa.default_memory_pool().release_unused()


def _chain_batch(rows) -> pa.RecordBatch:
    doc, other, *lists = zip(*rows)
    return pa.RecordBatch.from_pydict({"doc": pa.array(doc, pa.int64()), "other": pa.array(other, pa.int64())}
                                      | {name: pa.array(x, pa.list_(pa.int32())) for name, x in zip(("here", "there", "long"), lists)})


def _cut_words(batches):
    """Numbers of the words in the spans of texts, from rows of a text with its spans: (chain, side, start, words)."""
    known = WordNumbers()
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            if len(known) > KNOWN_WORDS:
                known.clear()
            counts = pc.list_value_length(part.column(1)).to_numpy()
            chain, side, start, end = (pc.list_flatten(c) for c in part.columns[1:])
            spans = zip(start.to_numpy().tolist(), end.to_numpy().tolist())
            words = []
            for text, count in zip(part.column(0).to_pylist(), counts.tolist()):
                # Half of a word's number is enough to compare it with few others.
                numbers = word_numbers(text, known).astype(np.uint32).view(np.int32)
                words += [numbers[a:b] for a, b in islice(spans, count)]
            ends = np.cumsum([0, *map(len, words)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(words)))
            yield pa.RecordBatch.from_arrays([chain, side, start, lists], names=["chain", "side", "start", "words"])
    pa.default_memory_pool().release_unused()


def _in_order(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that two short stretches have in common, in order."""
    if len(a) == len(b):
        same = np.flatnonzero(a == b)
        if len(same) >= LEAST_SIMILARITY * len(a) - 1:
            return same, same
    table = np.zeros((len(a) + 1, len(b) + 1), np.int64)
    for i, word in enumerate(a):
        table[i + 1, 1:] = np.maximum.accumulate(np.where(b == word, table[i, :-1] + 1, table[i, 1:]))
    found, i, j = [], len(a), len(b)
    while table[i, j]:
        if table[i - 1, j] == table[i, j]:
            i -= 1
        elif table[i, j - 1] == table[i, j]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return tuple(np.array(found[::-1], np.int64).reshape(-1, 2).T)


def _ahead(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of equal words as far as two stretches go on alike from their start.

    A differing word costs two equal ones: alike texts go on over it, unlike ones soon end.
    """
    length = min(len(a), len(b))
    same = a[:length] == b[:length]
    gain = (3 * same - 2).cumsum()
    last = int(gain.argmax()) if length else 0
    return same[:last + 1].nonzero()[0] if length and gain[last] > 0 else np.zeros(0, np.int64)


def matched_words(a: np.ndarray, b: np.ndarray, here, there, long) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that two texts have in common along a chain of runs, rising in both."""
    back = _ahead(a[:here[0]][::-1], b[:there[0]][::-1])[::-1]
    parts = [(here[0] - 1 - back, there[0] - 1 - back)]
    i, j = here[0], there[0]
    for x, y, n in zip(here, there, long):
        over = max(i - x, j - y, 0)
        if over >= n:
            continue
        x, y, n = x + over, y + over, n - over
        if x > i and y > j:
            between = _in_order(a[i:x], b[j:y])
            parts.append((i + between[0], j + between[1]))
        parts.append((np.arange(x, x + n), np.arange(y, y + n)))
        i, j = x + n, y + n
    ahead = _ahead(a[i:], b[j:])
    parts.append((i + ahead, j + ahead))
    return tuple(np.concatenate(side) for side in zip(*parts))


def alike_parts(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Passages long and alike enough among matched words: (start, end) in each text, and the words in common.

    The one with most words in common comes first, then those in what is left on both sides.
    """
    found, left = [], [(0, len(i))]
    while left:
        low, high = left.pop()
        for size in range(high - low, int(LEAST_SIMILARITY * LEAST_WORDS) - 1, -1):
            first, last = slice(low, high - size + 1), slice(low + size - 1, high)
            here, there = i[last] - i[first] + 1, j[last] - j[first] + 1
            fits = (here >= LEAST_WORDS) & (size >= LEAST_SIMILARITY * np.maximum(here, there) - 1e-9)
            if fits.any():
                at = low + int(fits.argmax())
                end = at + size
                found.append((int(i[at]), int(i[end - 1]) + 1, int(j[at]), int(j[end - 1]) + 1, size))
                left += [(low, at), (end, high)]
                break
    return found


def repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, four words in five alike at least.

    Columns: (key, start, end, other, other_start, other_end, similarity), in words from 0, ends
    excluded. ``other`` is the document with the least key among those that share the seeds, so
    all holders of a passage are tied together through it. Passages repeated only within one
    document don't count. Null and short texts give no rows, nor do rows with a null key.
    """
    checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc IS NOT NULL AND text IS NOT NULL")
    chains = (ties_to_first(texts).repartition("other", "doc").sortWithinPartitions("other", "doc")
              .mapInArrow(_chain_rows, "doc long, other long, here array<int>, there array<int>, long array<int>"))
    # The runs take more room than the texts and are no longer needed.
    chains = stored(chains)

    # Cut from each text the words around its chains, then bring both sides of a chain together. A text goes to Python
    # once for all chains that start from it, whose number its length bounds, and once for every TOGETHER neighbours
    # among those that lead to it from later texts, as these can be any number.
    named = chains.withColumn("chain", F.monotonically_increasing_id())
    spans = named.select("chain", F.explode(F.array(
        F.struct(F.col("doc"), F.col("here").alias("places"), "long", F.lit(0).alias("side")),
        F.struct(F.col("other").alias("doc"), F.col("there").alias("places"), "long", F.lit(1).alias("side")))).alias("s")).select(
            "chain", "s.doc", "s.side", F.greatest(F.element_at("s.places", 1) - MARGIN, F.lit(0)).alias("start"),
            (F.element_at("s.places", -1) + F.element_at("s.long", -1) + MARGIN).alias("end"))
    together = F.when(F.col("side") == 0, F.lit(-1)).otherwise(F.floor(F.col("chain") / TOGETHER))
    grouped = spans.groupBy("doc", together.alias("together")).agg(F.collect_list(F.struct("chain", "side", "start", "end")).alias("s"))

    # The sides part only after the cut, so that a text is read once for both.
    words = stored(grouped.join(texts, "doc").select("text", "s.chain", "s.side", "s.start", "s.end")
                   .mapInArrow(_cut_words, "chain long, side int, start int, words array<int>"))
    sides = [words.filter(F.col("side") == s).select("chain", F.col("start").alias(f"start{s}"), F.col("words").alias(f"words{s}")) for s in (0, 1)]

    @F.pandas_udf("array<struct<start:int,end:int,other_start:int,other_end:int,common:int>>")
    def aligned(a: pd.Series, b: pd.Series, here: pd.Series, there: pd.Series, long: pd.Series, at: pd.Series, other_at: pd.Series) -> pd.Series:
        out = []
        for x, y, h, t, n, i, j in zip(a, b, here, there, long, at, other_at):
            places, others = matched_words(x, y, h - i, t - j, n)
            out.append([dict(zip(("start", "end", "other_start", "other_end", "common"), p)) for p in alike_parts(places + i, others + j)])
        return pd.Series(out)

    paired = named.join(sides[0], "chain").join(sides[1], "chain").select(
        "doc", "other", F.explode(aligned("words0", "words1", "here", "there", "long", "start0", "start1")).alias("p")).select("doc", "other", "p.*")
    longest = F.greatest(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start"))
    # Two chains can lead to the same passage.
    return paired.distinct().select(F.col("doc").alias(key), "start", "end", "other", "other_start", "other_end",
                                    (F.col("common") / longest).alias("similarity"))


def without_words(text: str, starts: list[int], ends: list[int]) -> str:
    """A text without the given runs of words and the white space after them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.start() for m in WORD_BYTES.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for start, end in sorted(zip(starts, ends)):
        if end <= at:
            continue
        kept.append(raw[places[at] if at else 0:places[max(start, at)]] if start > at else b"")
        at = end
    kept.append(raw[places[at] if at else 0:])
    return b"".join(kept).decode("utf-8", "surrogatepass").rstrip()


def drop_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the passages that an earlier document has; a text that is nothing else goes.

    The first holder of a passage keeps it, and texts without repeats stay as they are.
    """
    spans = repeated_passages(df, key, text).groupBy(F.col(key).alias("_doc")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else without_words(t, list(s), list(e)) for t, s, e in zip(texts, starts, ends)])

    joined = df.join(spans, df[key] == F.col("_doc"), "left").withColumn(text, rest(text, "_starts", "_ends"))
    return joined.filter(F.col("_doc").isNull() | (F.length(text) > 0)).select(*df.columns)


def document_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents, each with the first document that has it."""
    return repeated_passages(read(spark, base, "documents")).withColumnRenamed("other", "other_doc_id")
