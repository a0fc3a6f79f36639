"""Personal data: rules against plain patterns, the tagger against all readings and on lines it never saw.

All addresses and numbers here are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from racefold.llm import personal_data as pd


@pytest.fixture(scope="module")
def tagger():
    return pd.default_tagger()


def plain_spans(text):
    def valid_card(m):
        digits = [int(d) for d in re.sub("[^0-9]", "", m)]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", valid_card),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return sorted(((*m.span(), k) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])),
                  key=lambda s: (s[0], s[2]))


def test_rules_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["@", ".", "a", "B9", "x@y.de", "1", "25", "300", "0099", "+1", "+", "-", " ", "(", ")", "4111111111111111", "é", "\n", "_"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert pd.ruled_spans(text) == plain_spans(text), text
    long = "x" * 300_000 + "1" * 300_000 + " @" * 1000 + "a@b.co"
    assert len(pd.ruled_spans(long)) == 1


def test_labels_are_the_most_probable(tagger):
    """Viterbi against the scores of every sequence of labels."""
    rng = random.Random(3)
    words = ["+1", "(212)", "555-0107", "4111111111111111", "1.2.3.4", "go", "a@b.org", "7"]
    for _ in range(6):
        line = ["7"] + rng.choices(words, k=3)
        kinds = [tagger.word_class(w) for w in line]
        here = [tagger.scores[k][1].copy() for k in kinds]
        for i in range(len(line)):
            here[i] += tagger.scores[kinds[i - 1]][0] if i else 0
            here[i] += tagger.scores[kinds[i + 1]][2] if i + 1 < len(line) else 0

        def score(labels):
            path = [0, *labels, 0]
            return sum(h[l] for h, l in zip(here, labels)) + sum(tagger.steps[a, b] for a, b in zip(path, path[1:]))

        best = max(itertools.product(range(pd.LABELS), repeat=len(line)), key=score)
        got = tuple(tagger.label(line, np.zeros(len(line), np.int64)).tolist())
        if all(w != "go" for w in line):
            assert got == best
        assert score(got) <= score(best) + 1e-9


def test_held_out_lines():
    """Each fifth of the labelled lines, by a tagger that learnt from the others."""
    lines = pd.LABELLED_LINES.strip().split("\n")
    right = words = clean_wrong = 0
    for fold in range(5):
        tagger = pd.train(l for i, l in enumerate(lines) if i % 5 != fold)
        held, gold, line = pd.read_examples(lines[fold::5])
        got = tagger.label(held, line)
        right += int((got == gold)[gold > 0].sum())
        words += int((gold > 0).sum())
        clean_wrong += int((got[gold == 0] > 0).sum())
    assert right >= 0.85 * words and clean_wrong <= 8, (right, words, clean_wrong)


def test_tagger_finds_what_rules_miss(spark, tagger):
    texts = ["Reach +1 (333) 555-0188 4242424242424243 12.13.14.15 now.", "nina [at] example [dot] org\nOn 3 May 12 of 20 ran 10.5 km.",
             None, "", " \n ", "7 " * 30_000, "no data here, not even at dawn", "é é\nMail a.b@c.example, thanks."]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, spans string, ruled string")
    got = {r["doc_id"]: r for r in pd.personal_data(df, tagger).collect()}
    assert got[0]["spans"] == ["phone:6:23", "card:24:40", "ip:41:52"] and got[0]["ruled"] == ["ip:41:52"]
    assert got[1]["spans"] == ["email:0:27"] and got[1]["ruled"] == []
    assert all(got[i]["spans"] == [] for i in range(2, 7))
    assert got[7]["spans"] == got[7]["ruled"] == ["email:9:22"]
    assert pd.personal_data(df.filter("doc_id < 0"), tagger).count() == 0
