"""Spelling variants against comparing every two words."""

import random
import re
from collections import Counter

from racefold.llm import spelling_variants as sv


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def every_variant(texts):
    """word -> (n, n_near, form, form_n, root) by comparing all words."""
    count = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in count if one_apart(w, v)] for w in count}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        if best and count[best] >= 10 * count[w]:
            forms[w] = best
    out = {}
    for w in count:
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (count[w], len(near[w]), forms.get(w), count.get(forms.get(w)), root)
    return out


def test_variants_equal_comparing_all(spark):
    rng = random.Random(2)
    syllables = ["ra", "re", "an", "na", "és", "És", "ss", "to"]
    words = ["".join(rng.choices(syllables, k=rng.choice([3, 4, 4, 5]))) for _ in range(120)]
    texts = []
    for word in words:
        for _ in range(3):
            at = rng.randrange(len(word))
            changed = rng.choice([word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "ÿ" + word[at + 1:]])
            texts.append(f"{changed} {changed.upper()}--{changed}1")
        texts.append(" ".join([word.capitalize()] * rng.choice([1, 2, 40, 900])))
    # A chain of forms, each ten times as frequent as the one before.
    texts += ["marathon " * 2500, "marathn " * 250, "maratn " * 25, "marathonx " * 20, "maratho " * 20, "maratnn marathn " * 2]
    texts += [None, "", " 12 ", "z" * 50_000, "z" * 50_000, "z" * 49_999 + " " + "z" * 49_999]
    df = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n long, word string").repartition(4)
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in sv.spelling_variants(df).collect()}
    want = every_variant(texts)
    assert got == want
    assert sum(n > 0 for _, n, *_ in want.values()) > 50 and len({r for *_, r in want.values()}) < len(want)
    assert sv.spelling_variants(df.filter("text IS NULL")).count() == 0


def test_change_at_every_place_is_found(spark):
    """Words of the least length changed at each character still share a signature."""
    word = "abcdefg"
    changed = {word[:i] + c + word[j:] for i in range(8) for c, j in (("x", i + 1), ("x", i), ("b", i + 1))} - {word}
    words = spark.createDataFrame([(w, 2) for w in changed | {word}], "word string, n long")
    assert {r["near"] for r in sv.near_words(words).filter(f"word = '{word}'").collect()} == changed
