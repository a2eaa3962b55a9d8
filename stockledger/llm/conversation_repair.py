"""Finds and repairs faults in the turns of conversations.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Of all ways to get there by
keeping, deleting, relabelling and inserting turns, the cheapest is taken, found
by dynamic programming over the turns with one candidate per role that may come
last.

Turns arrive sorted and are handled one by one.  Once all candidates begin with
the same edits, those are final: their turns go into the digest and are dropped.
So a long conversation needs memory for its undecided turns only, besides 16
bytes for every different turn and the edits themselves, which are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.edit_paths import ROOT, EditPaths
from stockledger.llm.text_blocks import text_blocks

KEEP, DELETE, INSERT, RELABEL = "K", "D", "I", "R"
COSTS = {KEEP: 0, DELETE: 3, INSERT: 2, RELABEL: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
#: Which role initials may follow which; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles that a conversation may end with.
LAST = ("", "a")

_SPACE = b" \t\n\v\f\r"
_ENDS = (b".", b"!", b"?")
_UNDECIDED = 64
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = f"conv_id long, {' long, '.join(_COUNTS)} long, audit string, repaired_sha256 string"


class Repair:
    """The cheapest repair of one conversation, whose turns are added in order."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self._modulus = modulus  # of the path hashes
        self._paths = EditPaths(modulus)
        self._best = {"": (0, ROOT)}  # cost and edits by role initial of the last turn
        self._allow_inserts()
        self._seen: set[bytes] = set()
        self._waiting: list[tuple[str, bytes]] = []  # turns whose edits are not final
        self._audit: list[str] = []
        self._digest, self._settled_last = hashlib.sha256(), ""
        self._initial: str | None = None
        self._turns: list[int] = []  # first, last and number of different turns
        self.counts = dict.fromkeys(_COUNTS, 0)

    def _offer(self, best: dict, last: str, cost: int, path: int, edit: str) -> bool:
        """Take a path for ``last`` if it is cheaper than the one held, or as cheap and first in order."""
        held = best.get(last)
        if held and held[0] < cost:
            return False
        longer = self._paths.extend(path, edit)
        if held and held[0] == cost and not self._paths.less(longer, held[1]):
            return False
        best[last] = cost, longer
        return True

    def _allow_inserts(self) -> None:
        """Reach further roles by inserted turns, where that is cheapest."""
        changed = True
        while changed:
            changed = False
            for last, (cost, path) in sorted(self._best.items()):
                for role in FOLLOWS[last]:
                    if role in ROLES:
                        changed |= self._offer(self._best, role, cost + COSTS[INSERT], path, INSERT)

    def _drop_hopeless(self) -> None:
        """Give up candidates without a user turn once they can't catch up with one that ends in "a".

        Both may go on with a user turn.  Only the empty one may take a system turn
        instead, and the other can delete that.
        """
        if "a" in self._best:
            cost = self._best["a"][0]
            for last, lead in (("", COSTS[DELETE]), ("s", 0)):
                if last in self._best and self._best[last][0] > cost + lead:
                    del self._best[last]

    def _fault(self, role: str, text: bytes) -> str | None:
        """The first fault that applies to a turn."""
        said = text.rstrip(_SPACE)
        if not said:
            return "blank"
        key = hashlib.blake2b(f"{len(role)}:{role}".encode() + text, digest_size=16).digest()
        if key in self._seen:
            return "duplicate"
        self._seen.add(key)
        return None if said[-1:] in _ENDS else "truncated"

    def add(self, turn: int | None, role: str, text: bytes) -> None:
        """Take the next turn: note its faults, and continue the best edits by it."""
        if turn is not None:
            first, last, different = self._turns or (turn, None, 0)
            self._turns = [first, turn, different + (turn != last)]
        initial = role[:1]
        if self._initial is not None and self._initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self._initial = initial
        fault = self._fault(role, text)
        if fault:
            self.counts[fault] += 1
        more = TRUNCATED_COST if fault == "truncated" else 0
        best: dict[str, tuple[int, int]] = {}
        for last, (cost, path) in sorted(self._best.items()):
            self._offer(best, last, cost + COSTS[DELETE], path, DELETE)
            for wanted in FOLLOWS[last] if fault in (None, "truncated") else "":
                if wanted == initial:
                    self._offer(best, wanted, cost + COSTS[KEEP] + more, path, KEEP)
                elif wanted in ROLES:
                    self._offer(best, wanted, cost + COSTS[RELABEL] + more, path, RELABEL)
        self._best = best
        self._allow_inserts()
        self._drop_hopeless()
        self._waiting.append((role, text))
        if len(self._waiting) % _UNDECIDED == 0:
            self._settle(self._paths.common([path for _, path in self._best.values()]))

    def _settle(self, path: int) -> None:
        """Make the edits of ``path``, with which all candidates begin, final."""
        edits, taken = self._paths.edits(path), 0
        for edit in edits:
            role, text = ("", b"") if edit == INSERT else self._waiting[taken]
            taken += edit != INSERT
            if edit == DELETE:
                continue
            if edit != KEEP:  # just one of the two roles can follow
                role = next(ROLES[initial] for initial in FOLLOWS[self._settled_last] if initial in ROLES)
            self._digest.update(b"\n" * (self._settled_last != "") + role.encode() + b":" + text)
            self._settled_last = role[:1]
        self._audit.append(edits)
        del self._waiting[:taken]
        fresh, grown = EditPaths(self._modulus), {}

        def replanted(old: int) -> int:
            at = ROOT
            for edit in self._paths.edits(old, path):
                if (at, edit) not in grown:
                    grown[at, edit] = fresh.extend(at, edit)
                at = grown[at, edit]
            return at

        self._best = {last: (cost, replanted(old)) for last, (cost, old) in self._best.items()}
        self._paths = fresh

    def result(self) -> tuple:
        """The counts, the edits' initials and the digest, once all turns are in."""
        cost, path = None, ROOT
        for last in LAST:
            if last in self._best:
                other_cost, other = self._best[last]
                if cost is None or other_cost < cost or (other_cost == cost and self._paths.less(other, path)):
                    cost, path = other_cost, other
        self._best = {"": (cost, path)}
        self._settle(path)
        if self._turns:
            first, last, different = self._turns
            self.counts["gaps"] = last - first + 1 - different
        self.counts["cost"] = cost
        return *self.counts.values(), "".join(self._audit), self._digest.hexdigest()


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversation after conversation; rows arrive sorted by conversation and turn."""
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    open_id, repair = None, None
    for batch, texts in text_blocks(batches):
        done = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "is_turn", "turn", "role"))
        for conv_id, is_turn, turn, role, text in zip(*columns, texts):
            if repair is None or conv_id != open_id:
                if repair is not None:
                    done.append((open_id, *repair.result()))
                open_id, repair = conv_id, Repair()
            if is_turn:
                repair.add(turn, role, text)
        if done:
            yield batch_of(done)
    if repair is not None:
        yield batch_of([(open_id, *repair.result())])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Reads ``conv_id, turn, role, text``; other columns are ignored.  Returns
    ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    how many turns are ``blank``, a ``duplicate`` of an earlier one or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end), the first that applies;
    how many neighbours are ``illegal`` by their roles; the repair's ``cost`` and
    ``audit``, the initials of its edits in order; and the digest of the repaired
    turns, ``role:text`` on a line each.  Blank and duplicate turns are always
    deleted.  Among equally cheap repairs the first in text order is taken.

    Turns are ordered by ``turn`` (missing ones first), then role and text.  A null
    role or text is an empty one, and rows without conv_id form one conversation.
    Conversations listed in ``conversations`` (``conv_id``) without any turn get
    zeros, no edits and the digest of an empty text.  The digest is one of a whole
    conversation in order, so one task reads all turns of a conversation.
    """
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        listed = conversations.select("conv_id").distinct().withColumn("is_turn", F.lit(False))
        rows = rows.unionByName(listed, allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair_batches, _RESULT))
