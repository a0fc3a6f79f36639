"""Corpus operations against brute-force versions, on small made-up rows that include odd ones."""

import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from racefold.llm import (byte_bpe, curve_shards, neighbours, page_text, passages, preferences, quality, simhash,
                          source_mix, toxicity)
from racefold.llm.common import numbered, word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, exact and near copies, a shared passage, and odd rows: null, empty, blank, repeated, one long word."""
    rng = random.Random(1)
    plain = [words(rng, rng.randint(30, 300)) for _ in range(60)]
    passage = words(rng, 80)
    near = plain[0].split()
    near[10] = "changed"
    texts = plain + [plain[0], plain[0], " ".join(near)] + [words(rng, 40) + " " + passage + " " + words(rng, 30) for _ in range(3)]
    texts += [None, "", " \n\t ", "x" * 5000, "a b", "same line here\n" * 9, "Ünï ½ \x85 \xa0  two  spaces\r\n"]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], DOCS).repartition(4), rows + [rows[5]]


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_numbering_is_gapless(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    assert sorted((r["v"], r["position"]) for r in numbered(df, "v").collect()) == [(i, i) for i in range(1000)]


def test_hilbert_neighbours_differ_by_one_step():
    side = 8
    cells = np.array([(a, b, c) for a in range(side) for b in range(side) for c in range(side)])
    index = curve_shards.hilbert_index(cells, 3)
    assert sorted(index) == list(range(side ** 3))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, documents):
    df, rows = documents
    got = curve_shards.curve_shards(df, ["source", "lang", "n_chars"], "doc_id", shards=5).collect()
    sizes = Counter(r["shard"] for r in got)
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))
    assert curve_shards.curve_shards(empty(spark), ["source", "n_chars"], "doc_id").count() == 0


def test_repeated_windows_against_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        text = [str(rng.randrange(3)).encode() for _ in range(rng.randrange(0, 60))]
        runs = Counter(tuple(text[i:i + 8]) for i in range(len(text) - 7))
        hit = {i + j for i in range(len(text) - 7) if runs[tuple(text[i:i + 8])] > 1 for j in range(8)}
        assert quality.repeated_window_words(text) == len(hit)


def test_quality_ledger(spark, documents):
    df, rows = documents
    ledger = {r["doc_id"]: r for r in quality.rule_ledger(df).collect()}
    assert all(ledger[i]["failures"] == 0 for i in range(60))
    few = 1 << list(quality.RULES).index("few_words")
    lines = next(i for i, t, *_ in rows if t and t.startswith("same line"))
    assert ledger[66]["n_words"] == ledger[67]["n_words"] == 0 and ledger[66]["failures"] == few
    assert ledger[lines]["n_dup_lines"] == 8 and ledger[lines]["n_repeat_words"] == 27
    costs = {r["rule"]: (r["fail"], r["fail_alone"]) for r in quality.ablation(quality.rule_ledger(df), quality.STANDARD).collect()}
    failed = [r["failures"] for r in quality.rule_ledger(df).collect()]
    assert costs["few_words"] == (sum(f & few > 0 for f in failed), sum(f == few for f in failed))
    assert quality.rule_ledger(empty(spark)).count() == 0


def test_fingerprint_against_plain_majority():
    text = "The cat sat on the mat and THE cat sat on the hat"
    low = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(low[i:i + 3]), 42) for i in range(len(low) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.majority_bits(simhash.shingle_hashes(text)) & (2**64 - 1) == want
    assert simhash.majority_bits(simhash.shingle_hashes(None)) == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_code_links_connect_all_that_are_near(spark, distance, monkeypatch):
    """Both the compared and the crowded buckets must give the components of the full comparison."""
    rng = random.Random(distance)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in list(codes)[:30]:
        for _ in range(4):
            code ^= 1 << rng.randrange(64)
            codes.add(code)
    codes = sorted(c - 2**64 if c >= 2**63 else c for c in codes)
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= distance

    def groups(links):
        root = {c: c for c in codes}

        def find(c):
            while root[c] != c:
                c = root[c]
            return c
        for a, b in links:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {c: find(c) for c in codes}

    want = groups([(a, b) for i, a in enumerate(codes) for b in codes[i + 1:] if near(a, b)])
    df = spark.createDataFrame([(c,) for c in codes], "code long")
    for crowd in (256,) if distance == 3 else (256, 1):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = [tuple(r) for r in simhash.code_links(df, distance).collect()]
        assert all(near(a, b) for a, b in links) or crowd == 256
        assert groups(links) == want


def test_near_duplicate_groups(spark, documents):
    df, _ = documents
    got = {r["doc_id"]: r["component"] for r in simhash.near_duplicates(df).collect()}
    assert got[0] == got[60] == got[61] == 0
    assert got[66] == got[67] == got[68] == 66
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_bpe_matches_the_library_and_round_trips(spark, documents, ranks):
    import tiktoken
    bpe = byte_bpe.ByteBpe(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    df, rows = documents
    ids = byte_bpe.encode_texts(df, ranks)
    found = {r["doc_id"]: r["ids"] for r in ids.collect()}
    assert all(found[i] == plain.encode_ordinary(t or "") for i, t, *_ in rows)
    back = {r["doc_id"]: bytes(r["text"]) for r in byte_bpe.decode_tokens(ids, ranks).collect()}
    assert all(back[i] == (t or "").encode() for i, t, *_ in rows)
    rng = random.Random(5)
    odd = ["".join(rng.choice(["a", "é", " ", "  ", "\n", "\xa0", "'s", "1", "½", "!", "\x1c", "中", "😀", "́"])
                   for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    assert [np.frombuffer(i, np.int32).tolist() for i in bpe.encode(odd)] == [plain.encode_ordinary(t) for t in odd]


def test_bpe_merges_many_words_at_once(ranks):
    """Words of one to 200 bytes share a merge; runs of equal letters have overlapping pairs of one rank."""
    import tiktoken
    bpe = byte_bpe.ByteBpe(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    random = np.random.default_rng(7)
    words = sorted({"".join(random.choice(list("aaabenrtüñ"), n)) for n in random.integers(1, 100, 3000)}
                   | {"a" * n for n in range(1, 201)})
    merged = bpe._merge([w.encode() for w in words])
    assert [np.frombuffer(merged[w.encode()], np.int32).tolist() for w in words] == [plain.encode_ordinary(w) for w in words]


def test_bpe_remembers_words_and_not_texts(ranks):
    """Texts with double spaces or without any are encoded right, and only words of bounded length are kept."""
    import tiktoken
    bpe = byte_bpe.ByteBpe(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = [f"{i}  two spaces,   then  three \n  and a line " * 9 for i in range(20)] + ["q1" * 300, "abc " + "x" * 500, "  ", ""]
    got = [np.frombuffer(ids, np.int32).tolist() for ids in bpe.encode(texts) + bpe.encode(texts)]
    assert got == [plain.encode_ordinary(t) for t in texts] * 2
    assert max(map(len, bpe.known)) <= byte_bpe.KNOWN_CHARS


def test_passages(spark, documents):
    df, _ = documents
    got = {(r["doc_id"], r["other"]): r for r in passages.repeated_passages(df).collect()}
    # documents 63 to 65 share 80 words after 40 of their own; 60 to 62 copy document 0
    assert {(64, 63), (65, 63), (60, 0), (61, 0), (62, 0)} <= set(got)
    assert all(d in (60, 61, 62, 64, 65) for d, _ in got)
    assert (got[64, 63]["start"], got[64, 63]["end"]) == (40, 120)
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeats(df).collect()}
    before = {i: t for i, t, *_ in documents[1]}
    assert 60 not in left and len(left[64].split()) == 70
    assert all(left[i] == before[i] for i in left if i not in (60, 61, 62, 64, 65))
    assert passages.repeated_passages(empty(spark)).count() == 0


def test_edited_passages(spark):
    """Every document pair shares one passage of 80 words, in which the later one has other words at random places."""
    rng = random.Random(5)
    rows, alike = [], [0.8, 0.85, 0.9, 0.95]
    for n in range(200):
        passage = words(rng, 80, 20000).split()
        edited = list(passage)
        for at in rng.sample(range(80), round(80 * (1 - alike[n % 4]))):
            edited[at] = "other" + str(at)
        rows += [(2 * n, " ".join([words(rng, 40, 20000), *passage, words(rng, 40, 20000)])),
                 (2 * n + 1, " ".join([words(rng, 70, 20000), *edited, words(rng, 40, 20000)]))]
    got = {}
    for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r["other"] == r["doc_id"] - 1 and r["similarity"] >= 0.8 and 68 <= r["start"] < r["end"] <= 152
        got[r["doc_id"]] = r["end"] - r["start"]
    for i in range(4):
        found = [got.get(2 * n + 1, 0) for n in range(i, 200, 4)]
        assert sum(f >= 50 for f in found) >= 48 and sum(found) >= 0.88 * 80 * 50


def test_passages_of_common_parts(spark):
    """Two documents share 60 words, every short run of which stands in an earlier document too."""
    rng = random.Random(6)
    rows = []
    for n in range(0, 100, 10):
        passage = words(rng, 60, 20000).split()
        parts = [" ".join([words(rng, 30, 20000), *passage[at:at + 16], words(rng, 30, 20000)]) for at in range(0, 50, 8)]
        whole = [" ".join([words(rng, 30, 20000), *passage, words(rng, 30, 20000)]) for _ in range(2)]
        rows += [(n + i, text) for i, text in enumerate(parts + whole)]
    got = {(r["doc_id"], r["other"], r["start"], r["end"])
           for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(n + 8, n + 7, 30, 90) for n in range(0, 100, 10)}


def test_stages_keep_rows_with_null_and_repeated_ids(spark, monkeypatch, tmp_path):
    rng = random.Random(8)
    first, second, third = (words(rng, 200) for _ in range(3))
    path = str(tmp_path / "documents")
    spark.createDataFrame([(None, first), (5, second), (5, second), (None, third), (7, third)], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    monkeypatch.setattr(quality, "passes", lambda policy: F.lit(True))
    assert corpus_pipeline.passing_quality(spark, docs, "").count() == 5
    left = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"] or 0) for r in left) == sorted([(first, 0), (second, 5), (third, 7)])


def test_chains_reach_the_best_score():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = rng.integers(0, 60, 12), rng.integers(0, 60, 12)
        best = [5.0] * 12
        for i in sorted(range(12), key=lambda i: (a[i], -b[i])):
            for j in range(12):
                if a[j] < a[i] and b[j] < b[i]:
                    best[i] = max(best[i], 5 + best[j] - 0.08 * (a[i] + b[i] - a[j] - b[j]))
        for chain in passages.best_chains(a, b)[:1]:
            score = 5 * len(chain) - 0.08 * (a[chain[-1]] + b[chain[-1]] - a[chain[0]] - b[chain[0]])
            assert (np.diff(b[chain]) > 0).all() and (np.diff(a[chain]) >= 0).all() and score >= max(best) - 1e-9


def test_mix_comes_near_its_targets(spark, documents):
    df, _ = documents
    sized = df.withColumn("size", word_count(F.col("text")))
    rows = source_mix.mix(sized, source_mix.rising_weights()).collect()
    total = sum(r["size"] for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"]
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= source_mix.BLOCK_TOKENS for s, t in targets.items())
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix(sized, source_mix.rising_weights()).collect()))


def test_shard_quotas_follow_the_highest_bids(spark):
    targets = [("a", 700.0), ("b", 210.0), ("c", 90.0)]
    df = spark.createDataFrame(targets, "source string, target double")
    got = Counter()
    for r in source_mix.shard_quotas(df, tokens=10, shards=4).collect():
        got[r["source"]] += r["blocks"]
    won = Counter()
    for _ in range(100):
        won[max(targets, key=lambda t: (t[1] / (2 * won[t[0]] + 1), t[0]))[0]] += 1
    assert got == won


def test_shard_quotas_of_thousands_of_millions_of_words(spark):
    df = spark.createDataFrame([("a", 2e9), ("b", 1e9)], "source string, target double")
    got = Counter()
    for r in source_mix.shard_quotas(df).collect():
        got[r["source"]] += r["blocks"]
    assert got == {"a": 125_000_000, "b": 62_500_000}


def test_preference_pairs(spark):
    """Turns made up for the test."""
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?")]
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame(shared + [(1, 3, "assistant", "because"), (1, 3, "assistant", "because"), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame(shared + [(1, 3, "assistant", "no idea"), (1, 4, "user", "oh")], schema)
    got = {(r["conv_id"], r["part"], r["turn"]): r for r in preferences.preference_pairs(chosen, rejected).collect()}
    assert set(got) == {(1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "chosen", 3), (1, "rejected", 3),
                        (1, "rejected", 4), (2, "chosen", 0)}
    row = got[1, "chosen", 3]
    assert row["text"][row["learn_from"]:row["learn_to"]] == "because<|im_end|>"
    assert got[1, "prompt", 1]["learn_from"] is None and got[1, "rejected", 4]["learn_from"] is None


def test_preference_pairs_that_differ_in_a_turn_without_number(spark):
    """Turns made up for the test."""
    schema = "conv_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "hi"), (2, None, "user", "same")]
    chosen = spark.createDataFrame(shared + [(1, None, "assistant", "good")], schema)
    rejected = spark.createDataFrame(shared + [(1, None, "assistant", "bad")], schema)
    got = sorted((r["conv_id"], r["part"], r["text"].split("\n")[1]) for r in preferences.preference_pairs(chosen, rejected).collect())
    assert got == [(1, "chosen", "good<|im_end|>"), (1, "prompt", "hi<|im_end|>"), (1, "rejected", "bad<|im_end|>"),
                   (2, "prompt", "same<|im_end|>")]


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<p><div class='w-1/2'>x", "</span><section>y"])
def test_pages_with_very_many_open_elements(tag):
    start = time.monotonic()
    page = tag * 30000 + "the text"
    assert page_text.main_text(page, page_text.best_container(page_text.page_blocks(page))).endswith("the text")
    assert time.monotonic() - start < 20


def test_page_text(spark):
    """Pages made up for the test; the second has a sidebar longer than its article."""
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/>menu</a></nav>"
            "<div class=\"post-{n}\"><h1>Head &amp; line</h1><p>One\n two<br>three<p>Four &lt;five&gt;</div>"
            "<div class=\"list\">{side}</div><div class=\"comments\"><p>first!</p></div><footer>&copy; x</footer></body></html>")
    rows = [(i, "http://h.example/x", page.replace("{n}", str(i)).replace("{side}", "go " * (200 if i == 1 else 1))) for i in range(4)]
    df = spark.createDataFrame(rows + [(9, None, None), (10, "http://h.example/", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(df).collect()}
    assert all(got[i] == "Head & line\nOne two three\nFour <five>" for i in range(4))
    assert got[9] == got[10] == ""


@pytest.mark.parametrize("page", [
    "<article><section class=intro><p>{a}</section><section class=history><p>{b}</section></article>",
    "<div class=page><h1>{a}</h1><div class=body><p>{b}</div></div>",
    "<div class='content with-sidebar'><p>{a}<p>{b}<div class=sidebar>aside</div></div>"])
def test_page_text_is_whole(page):
    """Pages made up for the test: an article in sections, a heading beside its text, a wrapper named for its sidebar."""
    a, b = "Heading of it", "text " * 60 + "end"
    page = "<body><nav><a href=/>menu</a></nav>" + page.format(a=a, b=b) + "<div class=comments>first!</div></body>"
    agreed = page_text.best_container(page_text.page_blocks(page))
    assert page_text.main_text(page, agreed) == a + "\n" + b


def test_toxicity_on_held_out_texts(spark):
    """Texts and the marker word are made up for the test."""
    rng = random.Random(2)
    rows = [(i, words(rng, 40, 300) + (" zorkface" if i % 5 == 0 else "")) for i in range(600)]
    texts = spark.createDataFrame(rows + [(9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.learn(texts, labels, F.col("doc_id") < 300)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(texts, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(300, 600)) and scores[9999] < 0.3
    nothing = toxicity.learn(texts, labels.limit(0), F.lit(True))
    assert 0 < toxicity.score_texts(texts, nothing).first()["score"] < 0.3


def test_larger_graphs_start_from_more_comparisons():
    assert neighbours.growth(100) == neighbours.growth(10_000) == 1 and neighbours.growth(160_000) == 4


def test_a_walk_keeps_as_many_nodes_in_a_larger_graph(spark, monkeypatch):
    """The work of a query must not grow with the number of vectors."""
    kept = []

    def watched(*args):
        found = walk(*args)
        kept.extend(r["count"] for r in found.groupBy("query").count().collect())
        return found

    walk = neighbours.search_graph
    monkeypatch.setattr(neighbours, "search_graph", watched)
    monkeypatch.setattr(neighbours, "SMALL", 75)
    vectors = np.random.default_rng(5).standard_normal((300, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(df, F.col("id") % 50 == 0).count() == 30
    assert len(kept) == 6 and max(kept) <= neighbours.BEAM


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 8)).astype(np.float32)
    vectors[300:340] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_vectors(df, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 20):
        likeness = np.round(unit @ unit[q], 12)
        likeness[q] = -2
        hits += len(set(np.lexsort((np.arange(400), -likeness))[:5]) & set(got[q]))
    assert got[0] == [300, 301, 302, 303, 304] and hits >= 0.95 * 100
    assert neighbours.nearest_vectors(df.limit(0), F.lit(True)).count() == 0
