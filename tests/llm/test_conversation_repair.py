"""Conversation repairs against a search over all edits. All turns here are made up for the tests."""

import hashlib
import random
import re
from functools import cache

import pytest

from stockledger.llm import conversation_repair
from stockledger.llm.edit_paths import EditPaths

EMPTY = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def _all_edits(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits, first in text order, by trying every sequence with few inserted turns."""
    faults, seen = [], set()
    for role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("delete" if not said or (role, text) in seen else said[-1] not in ".!?")
        seen.add((role, text))

    @cache
    def rest(at: int, made: str) -> list[tuple[int, str, tuple]]:
        if not re.fullmatch("s?(ua)*u?", made):
            return []
        found = [(0, "", ())] if at == len(turns) and re.fullmatch("(s?(ua)+)?", made) else []
        tries = [(2, "I", at, name, "") for name in ("user", "assistant")
                 if len(made) <= 2 * len(turns) + 2 and not made.endswith(name[0])]
        if at < len(turns):
            role, text = turns[at]
            tries.append((3, "D", at + 1, None, ""))
            if faults[at] != "delete":
                tries += [(faults[at], "K", at + 1, role, text)]
                tries += [(2 + faults[at], "R", at + 1, name, text) for name in ("user", "assistant")]
        for cost, edit, after, role, text in tries:
            if role == "":
                continue
            for more, edits, lines in rest(after, made + (role or "")[:1])[:1]:
                line = () if role is None else (f"{role}:{text}",)
                found.append((cost + more, edit + edits, line + lines))
        return sorted(found)

    return rest(0, "")[0]


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 5])
@pytest.mark.parametrize("undecided", [64, 2])
def test_repairs_are_the_cheapest_of_all(monkeypatch, modulus, undecided):
    """Also where path hashes collide all the time, and where edits become final early."""
    monkeypatch.setattr(conversation_repair, "_UNDECIDED", undecided)
    rnd = random.Random(4)
    for _ in range(150):
        turns = [(rnd.choice(["user", "assistant", "system", "tool", "unknown", ""]),
                  rnd.choice(["One.", "Two!", "three", "Four?\n", " ", "five"])) for _ in range(rnd.randrange(7))]
        repair = conversation_repair.Repair(modulus)
        for i, (role, text) in enumerate(turns):
            repair.add(i, role, text.encode())
        *counts, audit, digest = repair.result()
        cost, edits, lines = _all_edits(turns)
        assert (counts[-1], audit) == (cost, edits), turns
        assert digest == hashlib.sha256("\n".join(lines).encode()).hexdigest(), turns


def test_paths_compare_like_texts():
    rnd = random.Random(1)
    for modulus in ((1 << 61) - 1, 3):
        paths, texts = EditPaths(modulus), [""]
        for _ in range(300):
            parent, edit = rnd.randrange(len(texts)), rnd.choice("DK")
            assert paths.extend(parent, edit) == len(texts)
            texts.append(texts[parent] + edit)
        for _ in range(3000):
            a, b = rnd.randrange(len(texts)), rnd.randrange(len(texts))
            assert paths.less(a, b) == (texts[a] < texts[b])
            assert texts[a].startswith(paths.edits(paths.common([a, b])))


def test_a_long_conversation_keeps_few_turns():
    repair = conversation_repair.Repair()
    for i in range(20_000):
        repair.add(i, ("user", "assistant")[i % 2], b"Turn %d." % i)
        assert len(repair._waiting) <= 2 * conversation_repair._UNDECIDED and len(repair._paths) < 5000
    assert repair.result()[-2] == "K" * 20_000


def test_conversations_of_a_table(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And"), (1, 4, "user", "And"),
        (2, None, None, None), (2, None, "user", "Cut"), (None, 7, "system", "Rules."),
        (5, 3, "user", "x" * 200_000 + "."),
    ]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3)
    listed = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, listed).collect()}
    assert set(got) == {1, 2, None, 5, 9} and got[9] == EMPTY
    assert got[1][:7] == (2, 0, 1, 1, 1, 6, "KKDD")
    assert got[2][:6] == (0, 1, 0, 1, 1, 6)
    assert got[None] == (0, 0, 0, 0, 0, 3, "D", EMPTY[-1])
    assert got[5][5:7] == (2, "KI")
    assert conversation_repair.repair_conversations(turns.limit(0)).collect() == []
