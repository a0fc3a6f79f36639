"""Conversations mended at the least cost, so that user and assistant take turns.

A row that is blank or says again what was said before has to go; a text that stops without an
end mark is truncated. Edits keep, rename, delete or insert rows until the roles read: perhaps a
system row, then user and assistant in turn, at least once each; or nothing at all.

What an edit costs depends only on the roles and faults of the rows, not on their texts. So each
conversation is written as a signature of one letter a row, and equal signatures are solved once.
Signatures that end alike share the nodes of one automaton, built from the end: every node knows,
for each state of the grammar, the cost from there to the end and the edit to begin with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racefold.session import checkpoint_dir

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3, TRUNCATED: 3}
NEVER = float("inf")

# States of the grammar: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
# Per state, the role that has to follow (a system row may also come first) and the state it leads to.
WANTED = ("user", "user", "assistant", "user")
NEXT = (USER, USER, ASSISTANT, USER)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# Letter of a row that has to go. Others have the initial of their role, as a capital if truncated.
MUST_GO = "x"
OTHER_ROLE = "o"


def flag_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of every row, with its first ``fault`` (null: none).

    Rows of a conversation are ordered by turn, those without one first; ties by role, then text.
    A null text is blank. A repeated row is a duplicate from its second time on.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(F.coalesce(last, F.lit("")) == "", BLANK)
             .when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumn("fault", fault)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """All rows of a conversation one after the other in one partition, as a sorted stream."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, *[F.asc_nulls_first(c) for c in ("turn", "role", "text")], F.col("fault").eqNullSafe(DUPLICATE))


def _letter(initial: str, fault: str | None) -> str:
    if fault in (BLANK, DUPLICATE):
        return MUST_GO
    known = initial if initial in "sua" and initial else OTHER_ROLE
    return known.upper() if fault == TRUNCATED else known


def signatures(flagged: DataFrame) -> DataFrame:
    """One row per conversation: its signature, its faults by kind, missing turns and illegal neighbours.

    ``gaps`` counts turn numbers missing between the least and the greatest one. A task holds
    one letter a row of the conversation it reads.
    """
    kinds = (BLANK, DUPLICATE, TRUNCATED)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed():
            gaps = last_turn - first_turn + 1 - numbers if numbers else 0
            return [conv, gaps, *[counts[k] for k in kinds], illegal, "".join(letters)]

        started, conv, out = False, None, []
        for batch in batches:
            for key, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or key != conv:
                    if started:
                        out.append(closed())
                    started, conv, letters, counts, illegal, before = True, key, [], dict.fromkeys(kinds, 0), 0, None
                    first_turn = last_turn = None
                    numbers = 0
                if turn is not None and turn != last_turn:
                    first_turn = turn if first_turn is None else first_turn
                    last_turn, numbers = turn, numbers + 1
                if fault:
                    counts[fault] += 1
                illegal += before is not None and before + initial not in LEGAL_NEIGHBOURS
                before = initial
                letters.append(_letter(initial, fault))
            if out:
                yield _batch(out, target)
                out = []
        if started:
            yield _batch([closed()], target)

    target = flagged.sparkSession.createDataFrame([], flagged.select("conv_id").schema.add("gaps", "long")
                                                  .add("blank", "long").add("duplicate", "long").add("truncated", "long")
                                                  .add("illegal", "long").add("signature", "string")).schema
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    return _in_order(flagged).select("conv_id", "turn", initial.alias("initial"), "fault").mapInArrow(read, target)


def _batch(rows: list[list], schema) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)


def end_node() -> list[tuple[float, str]]:
    """(cost, first edit) per state when no row is left: only inserted rows can complete a turn."""
    return _with_inserts([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def node_before(letter: str, after: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """(cost, first edit) per state for a row's letter followed by what the node ``after`` stands for.

    Different edits have different letters, so the first one decides which of two equally cheap
    sequences is the lesser.
    """
    cut = COST[TRUNCATED] if letter.isupper() else 0
    role = letter.lower()
    best = []
    for state in range(4):
        options = [(COST[DELETE] + after[state][0], DELETE)]
        if letter != MUST_GO:
            options.append((COST[RENAME] + cut + after[NEXT[state]][0], RENAME))
            if role == WANTED[state][0]:
                options.append((cut + after[NEXT[state]][0], KEEP))
            if role == "s" and state == START:
                options.append((cut + after[SYSTEM][0], KEEP))
        best.append(min(options))
    return _with_inserts(best)


def _with_inserts(best: list[tuple[float, str]]) -> list[tuple[float, str]]:
    def insert(target: tuple[float, str]) -> tuple[float, str]:
        return COST[INSERT] + target[0], INSERT

    user, assistant = min(best[USER], insert(best[ASSISTANT])), min(best[ASSISTANT], insert(best[USER]))
    return [min(best[START], insert(user)), min(best[SYSTEM], insert(user)), user, assistant]


def walk(letters: str, nodes: list[list[tuple[float, str]]]) -> str:
    """The cheapest edits of a signature; ``nodes[n]`` stands for its last n letters."""
    state, left, edits = START, len(letters), []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        system = edit == KEEP and letters[-left].lower() == "s"
        if edit != DELETE:
            state = SYSTEM if system else NEXT[state]
        if edit != INSERT:
            left -= 1
    return "".join(edits)


def cheapest_edits(signed: DataFrame) -> DataFrame:
    """(signature, cost, audit) per distinct signature; ``audit`` has one letter an edit, in order.

    Signatures are dealt and sorted by their reversed letters, so those that end alike follow
    each other. The nodes of a common ending are made once and stay while it lasts; a task
    holds the nodes of one signature.
    """
    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, previous = [end_node()], ""
        for batch in batches:
            found = []
            for backwards in batch.column(0).to_pylist():
                del nodes[len(commonprefix([previous, backwards])) + 1:]
                for letter in backwards[len(nodes) - 1:]:
                    nodes.append(node_before(letter, nodes[-1]))
                previous, letters = backwards, backwards[::-1]
                found.append((letters, int(nodes[-1][START][0]), walk(letters, nodes)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["signature", "cost", "audit"])

    endings = signed.select(F.reverse("signature").alias("backwards")).distinct()
    return (endings.repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(solve, "signature string, cost long, audit string"))


def apply_edits(flagged: DataFrame, audits: DataFrame) -> DataFrame:
    """Rows (conv_id, place, role, text) of the mended conversations, from their ``audit``.

    A conversation's rows come together and in order within a partition. Each is read as a
    stream behind its audit, so a task holds no more of it than the edits.
    """
    schema = flagged.select("conv_id").schema.add("place", "long").add("role", "string").add("text", "string")
    target = flagged.sparkSession.createDataFrame([], schema).schema

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def inserted():
            # Rows that the edits insert before the next row, or at the end.
            nonlocal at, state, place
            while at < len(audit) and audit[at] == INSERT:
                out.append((conv, place, WANTED[state], ""))
                at, state, place = at + 1, NEXT[state], place + 1

        out, audit, at, state, place, conv = [], "", 0, START, 0, None
        for batch in batches:
            for key, header, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if header is not None:
                    audit, at, state, place, conv = header, 0, START, 0, key
                else:
                    step, at = audit[at], at + 1
                    if step != DELETE:
                        system = step == KEEP and state == START and role[0] == "s"
                        out.append((conv, place, role if step == KEEP else WANTED[state], text))
                        state, place = SYSTEM if system else NEXT[state], place + 1
                inserted()
            if out:
                yield _batch(out, target)
                out = []

    stream = (flagged.withColumn("audit", F.lit(None).cast("string"))
              .unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
              .withColumn("is_row", F.col("audit").isNull()))
    return _in_order(stream, "is_row").select("conv_id", "audit", "role", "text").mapInArrow(edit, target)


def text_digests(mended: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of mended rows as ``apply_edits`` returns them: ``role:text`` lines, joined."""
    schema = mended.select("conv_id").schema.add("repaired_sha256", "string")
    target = mended.sparkSession.createDataFrame([], schema).schema

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, conv = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    running, conv = hashlib.sha256(), key
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            if done:
                yield _batch(done, target)
        if running:
            yield _batch([(conv, running.hexdigest())], target)

    return mended.mapInArrow(digest, target)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what mending costs, the edits, and a digest of the result.

    ``turns`` has conv_id, turn, role and text, any of them null; other columns are not read. Rows
    without a conv_id form one conversation. An empty table gives no rows, and a conversation of
    which nothing remains has the digest of an empty text.
    """
    checkpoint_dir(turns.sparkSession)
    flagged = flag_faults(turns).checkpoint()
    signed = signatures(flagged).checkpoint()
    solved = signed.join(cheapest_edits(signed), "signature").checkpoint()
    digests = text_digests(apply_edits(flagged, solved)).withColumnRenamed("conv_id", "_conv")
    return (solved.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"), "signature"))
