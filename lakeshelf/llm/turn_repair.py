"""Find faults in conversations and the cheapest edits that repair them.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn.  The edits are found by dynamic
programming over the turns in order: for each role that may come next, the
cheapest list of edits so far.

The lists share their beginnings.  Each edit is a node linked to the edit before
it, so a turn adds a few nodes instead of copying lists.  Among equally cheap
lists the one that sorts first counts.  To compare two lists, nodes carry a
rolling hash of the way to them and links to the ancestors 1, 2, 4, ... steps
up: the longest common beginning is found in a logarithmic number of hash
comparisons, and a match of hashes is verified edit by edit up to the node that
both lists share.

Texts take no part in this.  They are read afterwards, in the same order, one
after another; no conversation is held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeshelf.llm.common import WORD_PATTERN, limit_batches, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn costs that stays although its text breaks off.
TRUNCATED_COST = 1

# What came last decides what may come next.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEW_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
_COMPLETE = (START, ASSISTANT)
_LEGAL_PAIRS = {"su", "ua", "au"}

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_ORDER = ["turn", "role", "digest", "second_digest"]


class EditTree:
    """Lists of edits that share their beginnings; node 0 is the empty list."""

    def __init__(self) -> None:
        self.edit, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, before: int, edit: str) -> int:
        """The list that ends in ``before``, with one more edit."""
        up = [before]
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.edit.append(edit)
        self.depth.append(self.depth[before] + 1)
        self.hash.append((self.hash[before] * _BASE + ord(edit)) % _MODULUS)
        self.up.append(up)
        return len(self.up) - 1

    def edits(self, node: int) -> str:
        found = []
        while node:
            found.append(self.edit[node])
            node = self.up[node][0]
        return "".join(reversed(found))

    def _cut(self, node: int, depth: int) -> int:
        """The beginning of a list, ``depth`` edits long."""
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether list ``a`` sorts before list ``b``."""
        common = min(self.depth[a], self.depth[b])
        x, y = self._cut(a, common), self._cut(b, common)
        if self.hash[x] == self.hash[y]:
            if self._same(x, y):
                return self.depth[a] < self.depth[b]
            return self.edits(a) < self.edits(b)
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if not self._same(self.up[x][0], self.up[y][0]):
            return self.edits(a) < self.edits(b)
        return self.edit[x] < self.edit[y]


class CheapestEdits:
    """The cheapest edits for the turns read so far, one list for each state."""

    def __init__(self) -> None:
        self.tree = EditTree()
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def _offer(self, best: dict, state: int, cost: int, before: int, edit: str) -> bool:
        known = best.get(state)
        if known and known[0] < cost:
            return False
        node = self.tree.add(before, edit)
        if known and known[0] == cost and not self.tree.less(node, known[1]):
            return False
        best[state] = cost, node
        return True

    def _insert(self) -> None:
        better = True
        while better:
            better = False
            for state, (cost, node) in list(self.best.items()):
                after = _AFTER[state, _NEW_ROLE[state][0]]
                better |= self._offer(self.best, after, cost + COSTS[INSERT], node, INSERT)

    def read(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Take in the next turn."""
        self._insert()
        best: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], node, DELETE)
            if must_go:
                continue
            cost += TRUNCATED_COST * truncated
            if (state, initial) in _AFTER:
                self._offer(best, _AFTER[state, initial], cost + COSTS[KEEP], node, KEEP)
            self._offer(best, _AFTER[state, _NEW_ROLE[state][0]], cost + COSTS[REROLE], node, REROLE)
        self.best = best

    def result(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        self._insert()
        ends = [self.best[s] for s in _COMPLETE if s in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and self.tree.less(other, node):
                cost, node = other_cost, other
        return cost, self.tree.edits(node)


class _Report:
    """Faults and edits of one conversation, read turn by turn."""

    def __init__(self) -> None:
        self.edits, self.seen = CheapestEdits(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.before = None

    def read(self, turn: int | None, initial: str, digest: int, second: int, blank: bool, truncated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        copy = not blank and (digest, second) in self.seen
        self.seen.add((digest, second))
        cut = truncated and not blank and not copy
        self.blank += blank
        self.duplicate += copy
        self.truncated += cut
        self.illegal += self.before is not None and self.before + initial not in _LEGAL_PAIRS
        self.before = initial
        self.edits.read(initial, blank or copy, cut)

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.edits.result()


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _audit(conv_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report, done = None, None, []

        def finished() -> pa.RecordBatch:
            ids, results = zip(*done, strict=True)
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, conv_type), *map(pa.array, zip(*results, strict=True))], ["conv_id", *_REPORT])

        for batch in batches:
            for conv, is_turn, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or conv != current:
                    if report:
                        done.append((current, report.result()))
                    current, report = conv, _Report()
                if is_turn:
                    report.read(*turn)
            if done:
                yield finished()
        if report:
            done.append((current, report.result()))
            yield finished()
    return run


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with a defined order: equal turn numbers go by role, then by a digest of the text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("digest"), F.xxhash64(F.lit(1), role, text).alias("second_digest"))


def _last_visible(text: Column) -> Column:
    """The last character that is not white space; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    A turn's first fault counts: ``blank`` (nothing visible), ``duplicate``
    (role and text seen earlier in the conversation), ``truncated`` (doesn't end
    in . ! or ?).  ``illegal`` counts neighbours whose roles may not follow one
    another, ``gaps`` missing turn numbers.  ``audit`` has one letter for each
    edit, in order: K keeps a turn, R gives it the role that is due, D deletes it
    (blank turns and duplicates must go), I inserts an empty turn of the role
    that is due.  ``cost`` adds up ``COSTS``, and 1 for each truncated turn that
    stays.  Of equally cheap edits those count that sort first.

    Turns go by number, NULL first.  A NULL role or text counts as one space.
    Rows without ``conv_id`` form one conversation.  ``conversations`` (conv_id)
    names further conversations to report, with zeros if they have no turn.
    """
    rows = _turns(turns)
    last = _last_visible(F.col("text"))
    narrow = rows.select(
        "conv_id", F.lit(True).alias("is_turn"), "turn", F.left("role", F.lit(1)).alias("initial"), "digest",
        "second_digest", (~F.col("text").rlike(WORD_PATTERN)).alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"), "role")
    if conversations is not None:
        narrow = narrow.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(),
                                    allowMissingColumns=True)
    ordered = (narrow.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER).drop("role"))
    kind = turns.schema["conv_id"].dataType
    return ordered.mapInArrow(_audit(to_arrow_type(kind)), f"conv_id {kind.simpleString()}, " + ", ".join(
        f"{name} {'string' if name == 'audit' else 'long'}" for name in _REPORT))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, each conversation led by its audit, to repaired turns."""
    audit, at, state, position = "", 0, START, 0
    for batch in batches:
        source, places, roles, texts = [], [], [], []

        def put(row: int, role: str, text: str, initial: str) -> None:
            nonlocal state, position
            for column, value in zip((source, places, roles, texts), (row, position, role, text), strict=True):
                column.append(value)
            state, position = _AFTER[state, initial], position + 1

        def insert(row: int) -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                put(row, _NEW_ROLE[state], "", _NEW_ROLE[state][0])
                at += 1

        for row, (edits, role, text) in enumerate(zip(
                *(batch.column(c).to_pylist() for c in ("audit", "role", "text")), strict=True)):
            if edits is not None:
                audit, at, state, position = edits, 0, START, 0
            else:
                if audit[at] == KEEP:
                    put(row, role, text, role[0])
                elif audit[at] == REROLE:
                    put(row, _NEW_ROLE[state], text, _NEW_ROLE[state][0])
                at += 1
            # Inserted turns follow the turn before them, so that the last ones need no turn after them.
            insert(row)
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id").take(pa.array(source, pa.int64())), "position": pa.array(places, pa.int64()),
            "role": pa.array(roles, pa.string()), "text": pa.array(texts, pa.string())})


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audit_conversations``: conv_id, position, role, text.

    A conversation's turns lie in one partition, one after another, in order of
    ``position`` (from 0).
    """
    limit_batches(turns.sparkSession)
    led = _turns(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (led.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
            .mapInArrow(_apply, f"conv_id {kind}, position long, role string, text string"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the repaired turns."""
    audits = stored(audit_conversations(turns, conversations), "conversation-audits")
    return audits, repaired_turns(turns, audits)
