"""Conversation audits and repairs against a search over all well-formed conversations.

All conversations are made up for the tests.
"""

import hashlib
import itertools
import random
from functools import lru_cache

from riskloom.llm.dialogues import Endings, audit_conversations, repair_conversations, transcript_digests


def searched(signature):
    """The cheapest edits, by aligning the turns with every conversation that is long enough to matter."""
    def align(goal):
        @lru_cache(None)
        def best(i, j):
            if i == len(signature) and j == len(goal):
                return 0, ""
            found = []
            if j < len(goal) and goal[j] != "s":
                found.append((3, "I", i, j + 1))
            if i < len(signature):
                found.append((4, "D", i + 1, j))
                if signature[i] != "x" and j < len(goal):
                    extra = 3 * signature[i].isupper()
                    if signature[i].lower() == goal[j]:
                        found.append((extra, "K", i + 1, j + 1))
                    if goal[j] != "s":
                        found.append((3 + extra, "R", i + 1, j + 1))
            options = [(cost + best(*to)[0], edit + best(*to)[1]) for cost, edit, *to in found]
            return min(options, default=(10 ** 9, ""))
        return best(0, 0)
    goals = [""] + [s + "ua" * n for s in ("", "s") for n in range(1, len(signature) // 2 + 3)]
    return min(map(align, goals))


def test_cheapest_edits():
    rng = random.Random(5)
    signatures = ["".join(x) for n in range(4) for x in itertools.product("suaoxSUAO", repeat=n)]
    signatures += ["".join(rng.choices("suaoxUA", k=rng.randrange(4, 12))) for _ in range(1500)]
    endings = Endings()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert endings.cheapest(signature) == searched(signature), signature


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Which day?"), (1, 2, "assistant", "Monday."),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "user", " \n"), (2, 5, "assistant", "It ends with"),
    (3, None, "assistant", "Hello!"), (3, 2, None, "Who?"), (3, 2, "user", None),
    (None, 7, "tool", "42."), (4, 1, "user", None),
]


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame([(*r, "x", 0) for r in ROWS],
                                  "conv_id long, turn long, role string, text string, audit string, position int")
    audits = audit_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 11, "KDDK"), 3: (0, 1, 0, 0, 2, 10, "RRD"),
                     None: (0, 0, 0, 0, 0, 4, "D"), 4: (0, 1, 0, 0, 0, 4, "D")}
    repaired = repair_conversations(turns, audits)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["system:Be brief.", "user:Which day?", "assistant:Monday."]
    assert lines[2] == ["user:Hi.", "assistant:It ends with"]
    assert set(lines) == {1, 2, 3}
    assert {r["conv_id"]: r["sha256"] for r in transcript_digests(repaired).collect()} == {
        k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    assert audit_conversations(turns.where("false")).count() == 0


def test_long_and_common_conversations(spark):
    long = [(0, i, "ua"[i % 2] + "x", f"Turn {i}.") for i in range(5001)]
    common = [(i, j, ("user", "assistant")[j % 2], f"Again {j}!") for i in range(1, 300) for j in range(3)]
    turns = spark.createDataFrame(long + common, "conv_id long, turn long, role string, text string")
    audits = audit_conversations(turns)
    found = {r["conv_id"]: (r["cost"], r["audit"]) for r in audits.collect()}
    assert found[0] == (3, "K" * 5001 + "I") and {found[i] for i in range(1, 300)} == {(3, "KKKI")}
    assert repair_conversations(turns, audits).count() == 5002 + 299 * 4
