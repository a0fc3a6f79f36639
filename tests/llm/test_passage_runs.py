"""Runs of words chosen and tied in packed buckets, against plain versions."""

import glob
import os
import random
import tempfile
import time

import numpy as np
import pyarrow as pa

from racefold.llm import passages as ps
from racefold.session import stored


def test_chosen_runs_are_the_least_of_their_windows():
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 8, 60):
        hashes = rng.integers(0, 50, size).astype(np.uint64)
        valid = rng.random(size) < 0.9
        want = {p for start in range(-7, size) for w in [[i for i in range(max(start, 0), min(start + 8, size)) if valid[i]]]
                for p in w if hashes[p] == min(hashes[w])}
        assert set(ps.least_of_windows(hashes, valid, 8).tolist()) == want


def test_ties_equal_comparing_all_runs(spark, monkeypatch):
    """Every five-word run of a text is tied to the first text that has it, in many small buckets."""
    monkeypatch.setattr(ps, "BUCKET_CHARS", 4000)
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(6)}" for _ in range(rng.choice([0, 3, 5, 40, 90]))) for _ in range(300)]
    texts += [" ".join(f"v{i}" for i in range(200)), "start " + " ".join(f"v{i}" for i in range(100, 150))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").repartition(3)
    got, long = set(), set()
    for r in ps.ties_to_first(df).collect():
        (got if r["width"] == ps.SEED_WORDS else long).update((r["doc"], r["other"], a, b) for a, b in zip(r["places"], r["theres"]))
    first, want = {}, set()
    for doc, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 4):
            holder, there = first.setdefault(tuple(words[at:at + 5]), (doc, at))
            if holder < doc:
                want.add((doc, holder, at, there))
    assert want <= got and len(got) <= len(want) + 20
    assert any(t[:2] == (301, 300) and t[3] - t[2] == 99 for t in long)


def test_wide_pairs_across_batches():
    """Pairs whose ties span few words are left out, wherever a batch ends."""
    rng = random.Random(3)
    rows = sorted((rng.randrange(4), rng.randrange(4, 9), rng.choice([5, 43]), sorted(rng.sample(range(12), rng.choice([1, 1, 2]))))
                  for _ in range(40))
    rows += [(9, 10, 5, [0]), (9, 11, 5, [0, 3]), (9, 12, 5, [1, 2])]
    want = {}
    for other, doc, width, places in rows:
        want.setdefault((other, doc), []).extend((p, p + 1, width) for p in places)
    want = {k: v for k, v in want.items() if max(p + w for p, _, w in v) - min(p for p, _, _ in v) >= ps.LEAST_TIED}
    schema = pa.schema({"other": pa.int64(), "doc": pa.int64(), "width": pa.int32(),
                        "places": pa.list_(pa.int32()), "theres": pa.list_(pa.int32())})
    listed = [dict(zip(schema.names, (*r, [p + 1 for p in r[3]]))) for r in rows]
    for size in (1, 3, 7, 100):
        batches = [pa.RecordBatch.from_pylist(listed[at:at + size], schema) for at in range(0, len(listed), size)]
        got = {(other, doc): list(zip(*(c.tolist() for c in ties))) for other, doc, *ties in ps._wide_pairs(iter(batches))}
        assert got == want
    assert (9, 10) not in want and (9, 11) in want and list(ps._wide_pairs(iter([]))) == []


def test_stored_rows_keep_no_shuffle_files(spark):
    """Files of a finished shuffle go even while its DataFrame is still at hand."""
    files = lambda: set(glob.glob(os.path.join(spark.conf.get("spark.local.dir", tempfile.gettempdir()), "blockmgr-*", "*", "shuffle_*.data")))
    before = files()
    dealt = spark.range(1000).repartition(3, "id")
    kept = stored(dealt)
    end = time.time() + 20
    while files() - before and time.time() < end:
        time.sleep(0.2)
    assert not files() - before
    assert kept.count() == dealt.count() == 1000


def test_spans_are_cut_from_a_text_that_comes_once():
    texts, known = ["a b c d e", "B c"], ps.WordNumbers()
    spans = [[(7, 0, 0, 2), (8, 1, 3, 99)], [(9, 1, 1, 2)]]
    lists = [pa.array([[s[i] for s in of] for of in spans], pa.list_(pa.int64() if i == 0 else pa.int32())) for i in range(4)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), *lists], names=["text", "chain", "side", "start", "end"])
    rows = [r for made in ps._cut_words([batch]) for r in made.to_pylist()]
    assert [(r["chain"], r["side"], r["start"]) for r in rows] == [(7, 0, 0), (8, 1, 3), (9, 1, 1)]
    for row, words in zip(rows, ("a b", "d e", "c")):
        assert row["words"] == ps.word_numbers(words, known).astype(np.uint32).view(np.int32).tolist()
