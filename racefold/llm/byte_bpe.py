"""Byte-level BPE: texts to token ids and back, by a public rank file.

Merging runs inside each task, on the tokens of many words in one array. Each round contracts
every word's pair of least rank, leftmost first, until no word has a pair left. Long words go
through a recursive DuckDB query instead. Most words of a corpus come again and again, so a
worker merges each word once and remembers its ids. Long words and whole texts are
not remembered, so that this memory has a bound whatever the texts are like.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from racefold.llm.common import per_text
from racefold.sources.tables import read

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Words a worker remembers at most, how many of them it keeps when it reaches that number, and
# texts it looks at together. The words met first are mostly the common ones, and they stay.
KNOWN_WORDS = 320_000
KEPT_WORDS = 160_000
TEXTS_AT_ONCE = 256
# Characters of a word that is remembered, and words that are merged together: each step of a
# merge keeps a row for every byte of them.
KNOWN_CHARS = 64
WORDS_AT_ONCE = 8_000
LONG_WORDS_AT_ONCE = 100
# Stands for a pair that makes no token; greater than any id.
NO_ID = (1 << 31) - 1

# The split pattern always cuts a text before a space that follows something else.
SPACE_AFTER_TEXT = regex.compile(r"(?<=\S)(?= )")

# For long words a round contracts every pair of least rank, which gives the same tokens, as no
# merge makes a pair of lower rank than its own. Equal neighbours ("aaa") can overlap; of a run
# of overlapping pairs every second one is free.
LONG_WORD_BYTES = 200
LONG_MERGE_SQL = """
WITH RECURSIVE state AS (
  SELECT word, pos, token, 0 AS step FROM pieces
  UNION ALL
  (WITH paired AS (
     SELECT s.*, m.id
     FROM (SELECT *, lead(token) OVER w AS follows, lead(pos) OVER w AS next_pos
           FROM state WINDOW w AS (PARTITION BY word ORDER BY pos)) s
     LEFT JOIN merges m ON m.l = s.token AND m.r = s.follows),
   best AS (SELECT word, min(id) AS id FROM paired WHERE id IS NOT NULL GROUP BY word),
   met AS (SELECT p.word, pos, next_pos, p.id,
                  lag(next_pos) OVER (PARTITION BY p.word ORDER BY pos) IS DISTINCT FROM pos AS fresh
           FROM paired p JOIN best USING (word, id)),
   runs AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY word ORDER BY pos) AS run FROM met),
   taken AS (SELECT word, pos, next_pos, id FROM runs
             QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY pos) % 2 = 1)
   SELECT p.word, p.pos, coalesce(t.id, p.token), step + 1
   FROM paired p SEMI JOIN best USING (word)
   LEFT JOIN taken t ON t.word = p.word AND t.pos = p.pos
   ANTI JOIN (SELECT word, next_pos AS pos FROM taken) g ON g.word = p.word AND g.pos = p.pos)
)
SELECT word, token FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as the content of its rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.db.register("given", pa.table(dict(zip("l r id".split(), np.array(merges, np.int32).T))))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.db.unregister("given")
        merges.sort()
        left, right, made = np.array([*merges, (max(ranks.values()) + 1, 0, 0)], np.int64).T
        self.pairs, self.made = left << 32 | right, made
        self.ranks = ranks
        self.tokens = pa.array([*sorted(ranks, key=ranks.get), b""], pa.binary())
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def _merged_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each two neighbours make together; NO_ID if they make none."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.made[at], NO_ID)

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word. A round contracts the leftmost pair of least rank in every word."""
        if not words:
            return {}
        ids = [b""] * len(words)
        lengths = np.array([len(w) for w in words])
        number = np.arange(len(words))
        token = self.bytes[np.frombuffer(b"".join(words), np.uint8)].astype(np.int64)
        ends = np.cumsum(lengths)
        pair = np.append(self._merged_ids(token[:-1], token[1:]), NO_ID)
        pair[ends - 1] = NO_ID
        while len(number):
            starts = ends - lengths
            # The place in the lower half makes the leftmost of equal pairs the least.
            best = np.minimum.reduceat(pair << 32 | np.arange(len(pair)), starts)
            going = best >> 32 < NO_ID
            if not going.all():
                settled = token.astype(np.int32).tobytes()
                for n, a, b in zip(*(c[~going].tolist() for c in (number, 4 * starts, 4 * ends))):
                    ids[n] = settled[a:b]
            at = best[going] & 0xFFFFFFFF
            token[at] = best[going] >> 32
            keep = np.repeat(going, lengths)
            keep[at + 1] = False
            # What a contracted pair makes with its neighbours is looked up anew.
            at = np.cumsum(keep)[at] - 1
            token, pair, number, lengths = token[keep], pair[keep], number[going], lengths[going] - 1
            ends = np.cumsum(lengths)
            last = at == ends - 1
            pair[at[last]] = NO_ID
            inner, later = at[~last], at[at > ends - lengths]
            pair[inner] = self._merged_ids(token[inner], token[inner + 1])
            pair[later - 1] = self._merged_ids(token[later - 1], token[later])
        return dict(zip(words, ids))

    def _merge_long(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each long word."""
        merged = {}
        for at in range(0, len(words), LONG_WORDS_AT_ONCE):
            merged.update(self._merge_long_together(words[at:at + LONG_WORDS_AT_ONCE]))
        return merged

    def _merge_long_together(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths) - lengths
        self.db.register("pieces", pa.table({
            "word": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "pos": (np.arange(lengths.sum()) - np.repeat(starts, lengths)).astype(np.int32),
            "token": self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]}))
        merged = self.db.sql(LONG_MERGE_SQL).to_arrow_table()
        self.db.unregister("pieces")
        ids = merged["token"].to_numpy().astype(np.int32).tobytes()
        ends = [0, *(4 * np.cumsum(np.bincount(merged["word"].to_numpy(), minlength=len(pieces)))).tolist()]
        return {p: ids[a:b] for p, a, b in zip(pieces, ends, ends[1:])}

    def _learn(self, chunks: set[str]) -> set[str]:
        """Note the ids of chunks and of the pieces that the split pattern cuts them into; return all that are new."""
        fresh, parted = set(), {}
        for chunk in chunks:
            cut = self.split.findall(chunk)
            fresh.update(cut)
            if len(cut) != 1:
                parted[chunk] = cut
        fresh.difference_update(self.known)
        coded = {p: p.encode("utf-8", "replace") for p in fresh}
        whole = {p: self.ranks[b].to_bytes(4, "little") for p, b in coded.items() if b in self.ranks}
        rest = sorted({b for b in coded.values() if b not in self.ranks})
        merged = {}
        for at in range(0, len(rest), WORDS_AT_ONCE):
            some = rest[at:at + WORDS_AT_ONCE]
            merged |= self._merge([b for b in some if len(b) <= LONG_WORD_BYTES])
            merged |= self._merge_long([b for b in some if len(b) > LONG_WORD_BYTES])
        self.known.update(whole)
        self.known.update({p: merged[b] for p, b in coded.items() if b in merged})
        for chunk, cut in parted.items():
            self.known[chunk] = b"".join(map(self.known.__getitem__, cut))
        return fresh | chunks

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS))
        cut = [self._chunks(t or "") for t in texts]
        found = [list(map(self.known.get, chunks)) for chunks in cut]
        fresh = {c for chunks, ids in zip(cut, found) if None in ids for c, i in zip(chunks, ids) if i is None}
        learnt = self._learn(fresh) if fresh else ()
        coded = [b"".join(map(self.known.__getitem__, chunks) if None in ids else ids) for chunks, ids in zip(cut, found)]
        for word in learnt:
            if len(word) > KNOWN_CHARS:
                del self.known[word]
        return coded

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Cut a text where the split pattern always cuts it: before a space after other text.

        Two spaces in a row are split by what follows them, so they stay together.
        """
        if "  " in text or not text:
            return SPACE_AFTER_TEXT.split(text) if text else []
        first, *rest = text.split(" ")
        return ([first] if first else []) + [" " + r for r in rest]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes of each text from its ids."""
        flat = np.frombuffer(b"".join(ids), np.int32)
        ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
        # Ids that the vocabulary lacks stand for nothing.
        flat = np.where((flat < 0) | (flat >= len(self.ranks)), len(self.ranks), flat)
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.tokens.take(pa.array(flat))), b"").to_pylist()


_LOADED: dict[str, ByteBpe] = {}


def _loaded(rank_file: bytes) -> ByteBpe:
    """The worker's own encoder, kept from task to task."""
    name = hashlib.sha256(rank_file).hexdigest()
    if name not in _LOADED:
        _LOADED[name] = ByteBpe(rank_file)
    return _LOADED[name]


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) per row of ``df``: the token ids of its whole text, none for a null or empty one."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        bpe = _loaded(shared.value)
        return lambda texts: [[np.frombuffer(i, np.int32) for i in bpe.encode(texts)]]

    return per_text(df, key, text, "ids array<int>", start, TEXTS_AT_ONCE)


def decode_tokens(df: DataFrame, ranks: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, text) per row of ``df``: the bytes that its token ids stand for."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        bpe = _loaded(shared.value)
        return lambda lists: [bpe.decode([np.array(i or [], np.int32).tobytes() for i in lists])]

    return per_text(df, key, ids, "text binary", start, TEXTS_AT_ONCE)


def token_digests(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return its token count with checksums of ids and decoded bytes."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        bpe = _loaded(shared.value)

        def digest(texts):
            ids = bpe.encode(texts)
            return [[len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                    [hashlib.sha256(t).hexdigest() for t in bpe.decode(ids)]]

        return digest

    return per_text(df, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, TEXTS_AT_ONCE)


def document_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, decode it again, and return its number of tokens and both checksums."""
    return token_digests(read(spark, base, "documents"), read_ranks())
