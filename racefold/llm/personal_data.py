"""Personal data in texts: rules for plain cases, and a tagger for those that the rules miss.

The rules read e-mail addresses, IP addresses, card and phone numbers by their form. They miss data
that stands next to other numbers, is spelt to fool robots or fails a check digit. A linear-chain
conditional random field finds such cases by the shapes of words. It learns from a small labelled
table and labels whole lines at their most probable reading (Viterbi), many lines at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.llm.common import per_text
from racefold.llm.personal_data_examples import LABELLED_LINES
from racefold.sources.tables import read

KINDS = ("email", "ip", "card", "phone")

# -- rules ------------------------------------------------------------------------------------

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The search starts at the first digit of a run only, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def ruled_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of what the rules find; the leftmost matches of each kind."""
    spans, free = [], 0
    for m in AT_DOMAIN.finditer(text):
        before = text[free:m.start()]
        start = free + len(before.rstrip(LOCAL_PART))
        if start < m.start():
            spans.append((start, m.end(), 0))
        free = m.end() if start < m.start() else m.start()
    spans += [(*m.span(), 1) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for pattern, kind, least, most in ((CARD, 2, 12, 19), (PHONE, 3, 9, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


# -- tagger -----------------------------------------------------------------------------------

# Label 0 is for other words; 2k + 1 begins data of kind k and 2k + 2 goes on with it.
LABELS = 1 + 2 * len(KINDS)
MASKED_SIGN = r"[(\[{<](?:at|dot)[)\]}>]"
TELLING = re.compile("[0-9@]|" + MASKED_SIGN)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKED = re.compile(r"\{\{(\w+):(.*?)\}\}")
BARRED = -1e9
KNOWN_WORDS = 200_000


def word_features(word: str) -> tuple[str, ...]:
    """What the tagger sees of a word: its shape, its signs, and how many digits it has."""
    if not TELLING.search(word):
        return ("plain",)
    bare = word.strip("\"'.,;:!?")
    masked = re.sub(MASKED_SIGN, "@", bare)
    runs = re.sub(r"[^\W\d_]+", "a", masked)
    shape = re.sub("[0-9]+", lambda m: "9" * min(len(m[0]), 5) if len(m[0]) < 12 else "N" if len(m[0]) < 20 else "X", runs)
    digits = sum(map(str.isdigit, bare))
    size = next(i for i, top in enumerate((0, 1, 2, 3, 4, 6, 8, 11, 19, digits)) if digits <= top)
    signs = "".join(sorted(set(re.sub("[0-9]+", "9", runs))))
    return f"shape {shape}", f"signs {signs}", f"digits {size}", f"digits {size} signs {signs}"


def allowed_steps() -> np.ndarray:
    """0 where one label may follow another, else a bar: only begun data goes on."""
    steps = np.zeros((LABELS, LABELS))
    for inside in range(2, LABELS, 2):
        steps[:, inside] = BARRED
        steps[[inside - 1, inside], inside] = 0
    return steps


def stretches(telling: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the runs that can hold personal data.

    A word that tells nothing, between two of its kind or line ends, never belongs to any: the
    model sets its label to 0. What lies between such words is labelled apart from the rest.
    """
    near = telling.copy()
    same = line[1:] == line[:-1]
    near[1:] |= telling[:-1] & same
    near[:-1] |= telling[1:] & same
    opens = near.copy()
    opens[1:] &= ~(near[:-1] & same)
    starts = np.flatnonzero(opens)
    ends = near.copy()
    ends[:-1] &= ~(near[1:] & same)
    return starts, np.flatnonzero(ends) - starts + 1


@dataclass
class Tagger:
    """Weights of a conditional random field: per feature, place (word before, at, after) and label, and per step."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    classes: dict[tuple[str, ...], int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def word_class(self, word: str) -> int:
        """Number of a word's feature set, whose scores are summed once."""
        if word not in self.known:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            seen = word_features(word)
            if seen not in self.classes:
                self.classes[seen] = len(self.scores)
                rows = [self.features[f] for f in seen if f in self.features]
                self.scores.append(self.weights[rows].sum(axis=0))
            self.known[word] = self.classes[seen]
        return self.known[word]

    def label(self, words: list[str], line: np.ndarray) -> np.ndarray:
        """The most probable label of each word; ``line`` numbers the words' lines."""
        labels = np.zeros(len(words), np.int8)
        if not words:
            return labels
        kinds = np.fromiter(map(self.word_class, words), np.int64, len(words))
        telling = kinds != self.word_class("plain")
        starts, lengths = stretches(telling, line)
        longest_first = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest_first], lengths[longest_first]
        table = np.array(self.scores)
        same = np.append(line[1:] == line[:-1], False)
        best, origins = None, []
        for t in range(lengths[0] if len(lengths) else 0):
            at = starts[:np.searchsorted(-lengths, -t, side="left")]
            at = at + t
            here = table[kinds[at], 1]
            after = same[at]
            here[after] += table[kinds[at[after] + 1], 2]
            before = (at > 0) & same[at - 1]
            here[before] += table[kinds[at[before] - 1], 0]
            if best is None:
                best = self.steps[0] + here
            else:
                paths = best[:len(at), :, None] + self.steps
                origins.append(paths.argmax(axis=1).astype(np.int8))
                best[:len(at)] = paths.max(axis=1) + here
        if best is not None:
            chosen = (best + self.steps[:, 0]).argmax(axis=1)
            for t in range(lengths[0] - 1, -1, -1):
                count = np.searchsorted(-lengths, -t, side="left")
                labels[starts[:count] + t] = chosen[:count]
                if t:
                    chosen[:count] = origins[t - 1][np.arange(count), chosen[:count]]
        return labels

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """(start, end, kind number) of the tagged data of each text."""
        words, places, line, lines = [], [], [], 0
        for number, text in enumerate(texts):
            # Lines without any telling word have nothing to label.
            done = 0
            while hit := TELLING.search(text, done):
                begin = text.rfind("\n", 0, hit.start()) + 1
                done = text.find("\n", hit.end())
                done = len(text) if done < 0 else done
                for m in WORD.finditer(text, begin, done):
                    words.append(m[0])
                    places.append((number, m.start()))
                    line.append(lines)
                lines += 1
        labels = self.label(words, np.array(line, np.int64))
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for i in np.flatnonzero(labels % 2):
            last = i
            while last + 1 < len(labels) and labels[last + 1] == labels[i] + 1 and line[last + 1] == line[i]:
                last += 1
            kind, (number, start) = int(labels[i] - 1) // 2, places[i]
            end = places[last][1] + len(words[last])
            data = texts[number][start:end]
            lead = re.match(r"[^\w+(]*" if KINDS[kind] == "phone" else r"\W*", data)[0]
            tail = re.search(r"[\W_]*\Z", data[-64:])[0]
            if len(lead) + len(tail) < len(data):
                found[number].append((start + len(lead), end - len(tail), kind))
        return found


def read_examples(lines: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of labelled lines, their labels and the numbers of their lines."""
    words, labels, line = [], [], []

    def add(word, label, number):
        words.append(word)
        labels.append(label)
        line.append(number)

    for number, marked in enumerate(lines):
        at = 0
        for m in [*MARKED.finditer(marked), None]:
            plain = marked[at:m.start() if m else None]
            # Signs that touch the data belong to its words.
            glued = bool(plain) and not plain[0].isspace() and at > 0
            for i, word in enumerate(WORD.findall(plain)):
                if i == 0 and glued:
                    words[-1] += word
                else:
                    add(word, 0, number)
            if m:
                opening = ""
                if plain and not plain[-1].isspace():
                    opening = words.pop()
                    del labels[-1], line[-1]
                begin = 2 * KINDS.index(m[1]) + 1
                for i, word in enumerate(WORD.findall(m[2])):
                    add(word if i else opening + word, begin + (i > 0), number)
                at = m.end()
    return words, np.array(labels), np.array(line)


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    """Logarithm of summed exponentials."""
    top = scores.max(axis=axis, keepdims=True)
    return (np.log(np.exp(scores - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def train(lines: Iterable[str], rounds: int = 250, rate: float = 0.1, decay: float = 0.02) -> Tagger:
    """Fit a tagger to labelled lines by maximum likelihood with a quadratic penalty.

    All stretches are followed side by side, forwards and backwards, in arrays of their greatest length.
    """
    words, gold, line = read_examples(lines)
    seen = [word_features(w) for w in words]
    names = {f: i for i, f in enumerate(sorted({f for s in seen for f in s}))}
    telling = np.array([s != ("plain",) for s in seen])
    starts, lengths = stretches(telling, line)
    # Rows of (stretch, step, feature row), a feature row being feature and place in one number.
    cells = []
    for s, (start, length) in enumerate(zip(starts, lengths)):
        for t in range(length):
            for place, i in enumerate((start + t - 1, start + t, start + t + 1)):
                if 0 <= i < len(words) and line[i] == line[start]:
                    cells += [(s, t, 3 * names[f] + place) for f in seen[i]]
    stretch, step, row = np.array(cells).T
    count, longest = len(starts), lengths.max()
    inside = np.arange(longest) < lengths[:, None]
    truth = np.zeros((count, longest), np.int64)
    truth[inside] = np.concatenate([gold[s:s + n] for s, n in zip(starts, lengths)])
    bars = allowed_steps()
    sizes = (3 * len(names), LABELS), (LABELS, LABELS)
    cut = sizes[0][0] * LABELS
    values = np.zeros(cut + LABELS * LABELS)
    moment, spread = np.zeros_like(values), np.zeros_like(values)
    padded = np.concatenate([np.zeros((count, 1), np.int64), truth, np.zeros((count, 1), np.int64)], axis=1)
    target_steps = np.zeros(sizes[1])
    np.add.at(target_steps, (padded[:, :-1][np.arange(longest + 1) <= lengths[:, None]],
                             padded[:, 1:][np.arange(longest + 1) <= lengths[:, None]]), 1)
    for turn in range(1, rounds + 1):
        weights, steps = values[:cut].reshape(sizes[0]), values[cut:].reshape(sizes[1]) + bars
        scores = np.zeros((count, longest, LABELS))
        np.add.at(scores, (stretch, step), weights[row])
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = steps[0] + scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = _total(forward[:, t - 1, :, None] + steps, 1) + scores[:, t]
        for t in range(longest - 1, -1, -1):
            going = _total(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2) if t + 1 < longest else steps[:, 0]
            backward[:, t] = np.where((lengths == t + 1)[:, None], steps[:, 0], going)
        whole = _total(forward[:, 0] + backward[:, 0], 1)
        chance = np.exp(forward + backward - whole[:, None, None]) * inside[:, :, None]
        expected = chance.copy()
        expected[np.arange(count)[:, None], np.arange(longest), truth] -= inside
        slope = np.zeros(sizes[0])
        np.add.at(slope, row, expected[stretch, step])
        pairs = np.zeros(sizes[1])
        pairs[0] += chance[:, 0].sum(axis=0)
        pairs[:, 0] += chance[np.arange(count), lengths - 1].sum(axis=0)
        for t in range(1, longest):
            on = lengths > t
            pairs += np.exp(forward[on, t - 1, :, None] + steps + (scores[on, t] + backward[on, t])[:, None, :]
                            - whole[on, None, None]).sum(axis=0)
        gradient = np.concatenate([slope.ravel(), (pairs - target_steps).ravel()]) + decay * values
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        values = values - rate * (moment / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    return Tagger(names, values[:cut].reshape(-1, 3, LABELS), values[cut:].reshape(sizes[1]) + bars)


def default_tagger() -> Tagger:
    return train(LABELLED_LINES.strip().split("\n"))


# -- both -------------------------------------------------------------------------------------

def all_spans(ruled: list[tuple[int, int, int]], tagged: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Everything the rules found, and what the tagger found elsewhere."""
    added, at, reach = [], 0, -1
    for start, end, kind in tagged:
        while at < len(ruled) and ruled[at][0] < end:
            reach, at = max(reach, ruled[at][1]), at + 1
        if reach <= start:
            added.append((start, end, kind))
    return sorted(ruled + added, key=lambda s: (s[0], s[2]))


def personal_data(df: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ruled, spans) per row: spans of personal data in its whole text, as ``kind:start:end``.

    ``ruled`` lists what the rules find and ``spans`` also what the tagger adds, both by start;
    places count characters and the end is exclusive. A null or empty text has none. Repeated
    rows give equal rows, and other columns are not carried along.
    """
    def start():
        def show(spans):
            return [f"{KINDS[k]}:{a}:{b}" for a, b, k in spans]

        def work(texts):
            whole = [t or "" for t in texts]
            ruled = [ruled_spans(t) for t in whole]
            return [list(map(show, ruled)), [show(all_spans(r, t)) for r, t in zip(ruled, tagger.spans(whole))]]

        return work

    return per_text(df, key, text, "ruled array<string>, spans array<string>", start)


def document_personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: what the rules count of each kind, and all spans."""
    found = personal_data(read(spark, base, "documents"), default_tagger())

    def count(kind):
        return F.size(F.filter("ruled", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("ruled", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
