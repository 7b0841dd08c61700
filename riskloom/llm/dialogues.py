"""Finding faults in conversations and repairing them with the cheapest edits.

A repaired conversation is empty, or one or more user-assistant exchanges after at most one system
turn; roles are told apart by their initial.  Turns may be kept, given the other role or deleted, and
empty turns may be inserted.  Blank turns and repeated ones have to go; a turn that breaks off may
stay at a price.

What an edit costs later depends only on the faults and roles of the turns that follow.  So every
conversation becomes a signature, one letter a turn, and signatures are read from the end: those with
a common ending share its nodes in an acyclic word graph, and the cost to go and the best next edit
are worked out once for each node and state of the grammar.  Sorting by the reversed signature brings
common endings together; only the nodes of the signature at hand are held.  Signatures that very many
conversations share are spread over several tasks.

Turns are taken in order of ``turn``, NULL first; where it is equal, by role and the text's digest.
Defined results: a NULL role or text counts as empty; a conversation with a NULL id is one like any
other; repeated rows are repeated turns; an empty table gives no rows; other columns are ignored.  A
conversation's texts are streamed and never held together; only its signature is.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import saved

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_PRICE = 3
WHITE = " \t\n\x0b\f\r"
MUST_GO = "x"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Grammar: state -> role initial -> next state.  A conversation may end in the states of ``ENDS``.
GRAMMAR = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: The role that an inserted or changed turn gets in each state.
NEEDED = "uuau"


def _with_insertions(best: list) -> tuple:
    """``best`` holds ``(cost, edit)`` per state without insertions; add those that are cheaper."""
    for _ in GRAMMAR:
        for state, role in enumerate(NEEDED):
            best[state] = min(best[state], (best[GRAMMAR[state][role]][0] + PRICE[INSERT], INSERT))
    return tuple(best)


#: What is left to do after the last turn, per state: its cost and the next edit.
AT_END = _with_insertions([(0, "") if state in ENDS else (float("inf"), "") for state in range(len(GRAMMAR))])


@lru_cache(None)
def _before(costs: tuple, turn: str) -> tuple:
    """``(cost, edit)`` per state before a turn, given the costs after it; of equal costs the first letter wins."""
    extra = TRUNCATED_PRICE if turn.isupper() else 0
    best = []
    for state, role in enumerate(NEEDED):
        options = [(costs[state] + PRICE[DELETE], DELETE)]
        if turn != MUST_GO:
            options.append((costs[GRAMMAR[state][role]] + PRICE[REROLE] + extra, REROLE))
            if turn.lower() in GRAMMAR[state]:
                options.append((costs[GRAMMAR[state][turn.lower()]] + PRICE[KEEP] + extra, KEEP))
        best.append(min(options))
    return _with_insertions(best)


class Endings:
    """Nodes of the word graph for the ending of one signature, shortest ending first.

    Each node holds the least cost to go and, per state, what it costs beyond that and the next edit.
    """

    def __init__(self):
        self.signature, self.nodes, self.found = "", [(0, AT_END)], (AT_END[0][0], "")

    def cheapest(self, signature: str) -> tuple[int, str]:
        """Cost and edits of a signature; what it shares with the ending of the one before is reused."""
        if signature != self.signature:
            shared, limit = 0, min(len(signature), len(self.signature))
            while shared < limit and signature[-1 - shared] == self.signature[-1 - shared]:
                shared += 1
            del self.nodes[shared + 1:]
            for turn in reversed(signature[:len(signature) - shared]):
                base, after = self.nodes[-1]
                found = _before(tuple([cost for cost, _ in after]), turn)
                least = min(found)[0]
                self.nodes.append((base + least, tuple([(cost - least, edit) for cost, edit in found])))
            self.signature, self.found = signature, (self.nodes[-1][0] + self.nodes[-1][1][0][0], self._edits(signature))
        return self.found

    def _edits(self, signature: str) -> str:
        state, at, edits = 0, 0, []
        while edit := self.nodes[len(signature) - at][1][state][1]:
            edits.append(edit)
            if edit == KEEP:
                state = GRAMMAR[state][signature[at].lower()]
            elif edit != DELETE:
                state = GRAMMAR[state][NEEDED[state]]
            at += edit != INSERT
        return "".join(edits)


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.sha2(text, 256).alias("digest"), text.alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the missing turn numbers between the first and last; the turns whose
    first fault is being ``blank``, ``duplicate`` or ``truncated``; ``illegal``, the neighbouring roles
    that never follow one another; ``cost`` and ``audit``, the initials of the edits in order.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(F.col("end") == "", "blank").when(again, "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    role = F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    marked = (_turns(turns).select("conv_id", "turn", "role", "digest", end.alias("end"), initial.alias("initial"))
              .repartition("conv_id").withColumn("fault", fault).withColumn("letter", letter))
    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    per_conversation = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "letter", "initial"))).alias("all"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"))
    size, initials = F.size("all"), F.col("all.initial")
    pairs = F.zip_with(F.slice(initials, 1, size - 1), F.slice(initials, 2, size), lambda a, b: F.concat(a, b))
    signatures = saved(per_conversation.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join("all.letter", "").alias("signature")), "conversation-signatures")

    def solve(batches):
        endings = Endings()
        for batch in batches:
            found = [endings.cheapest(s) for s in batch.column("signature").to_pylist()]
            kept = batch.drop_columns(["signature", "ending"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                [*kept.schema.names, "cost", "audit"])

    kept = signatures.drop("signature").schema.add("cost", "long").add("audit", "string")
    return (signatures.withColumn("ending", F.reverse("signature")).repartitionByRange("ending", "conv_id")
            .sortWithinPartitions("ending", "conv_id").mapInArrow(solve, kept))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in ``audits``: ``conv_id, position, role, text``.

    The turns of a conversation come one after another in one partition.
    """
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                       for c in ("turn", "role", "digest", "text")], "audit")
    kinds = [("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]

    def repair(batches):
        conv_id, edits, at, state, position = None, "", 0, 0, 0

        def insertions():
            nonlocal at, state, position
            while edits[at: at + 1] == INSERT:
                yield conv_id, position, ROLES[NEEDED[state]], ""
                at, state, position = at + 1, GRAMMAR[state][NEEDED[state]], position + 1

        def edited(batch):
            nonlocal conv_id, edits, at, state, position
            for owner, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    yield from insertions()
                    conv_id, edits, at, state, position = owner, audit, 0, 0, 0
                    continue
                yield from insertions()
                edit, at = edits[at], at + 1
                if edit == DELETE:
                    continue
                initial = role[0] if edit == KEEP else NEEDED[state]
                yield conv_id, position, role if edit == KEEP else ROLES[initial], text
                state, position = GRAMMAR[state][initial], position + 1

        for batch in batches:
            kind = pa.schema([batch.schema.field("conv_id"), *kinds])
            yield _batch(edited(batch), kind)
        if edits:
            yield _batch(insertions(), kind)

    return (rows.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(repair, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position long, role string, text string"))


def _batch(rows, kind: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(kind)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, from :func:`repair_conversations`.

    A conversation without turns has no row.
    """
    def digest(batches):
        owner, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if running:
                        done.append((owner, running.hexdigest()))
                    owner, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            kind = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())])
            yield _batch(done, kind)
        if running:
            yield _batch([(owner, running.hexdigest())], kind)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(
        digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
