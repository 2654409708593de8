"""Conversations repaired by the cheapest edits that make them well-formed.

A well-formed conversation may open with a system turn and then holds pairs of
a user's and an assistant's turn. Turns are kept, given the other role,
deleted or inserted, each at a cost, so a repair is a path through a lattice
of turns and states (what the last kept turn was). An auction finds it: every
node has a price, a path grows along the cheapest arc for as long as that arc
is paid for by its node's price, and otherwise the price goes up and the path
shrinks by that node. Prices that have settled are the costs to the end, so the
arcs that they pay for exactly are those of all cheapest repairs. Of these the
alphabetically first sequence of edits is taken.

No step needs a whole conversation: turns are ordered by Spark and handled in
segments. For a conversation of several segments, the cost of each segment
from each state to each other is worked out first, and only these few numbers
are chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.work import stored

DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
#: Added for a truncated turn that is not deleted.
TRUNCATED = 5

#: What the last turn was: none yet, the system's, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Whose turn a new or renamed turn is in each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Cost of closing a conversation in each state, by inserting what is missing.
CLOSING = (0, 10, 5, 0)
_NEVER = 1 << 40

#: Turns of one segment are 2 ** SEGMENT_BITS at most.
SEGMENT_BITS = 12
#: Turns whose prices settle together.
_BLOCK = 8


def _arcs(code: str) -> list[list[tuple[str, int, int, int]]]:
    """Per state, the edits (letter, cost, turns passed, next state) at a turn, in the order of their letters.

    ``code`` is the initial of a turn's role, in capitals if it is truncated,
    or ``-`` for a turn that must go.
    """
    late = TRUNCATED * code.isupper()
    out = []
    for state in STATES:
        arcs = [(DELETE, COST[DELETE], 1, state), (INSERT, COST[INSERT], 0, _NEXT[state])]
        if code != "-":
            if (state, code.lower()) in _KEPT:
                arcs.append((KEEP, COST[KEEP] + late, 1, _KEPT[state, code.lower()]))
            arcs.append((RENAME, COST[RENAME] + late, 1, _NEXT[state]))
        out.append(arcs)
    return out


ARCS = {code: _arcs(code) for code in "-suaxSUAX"}


class Lattice:
    """Prices of all states before each turn of ``codes``, given the costs behind the last one."""

    def __init__(self, codes: str, closing: tuple[int, ...]):
        self.codes = codes
        self.prices = [[0] * 4 for _ in codes] + [list(closing)]
        self.settled = [[False] * 4 for _ in codes] + [[True] * 4]
        for begin in range((len(codes) - 1) // _BLOCK * _BLOCK, -1, -_BLOCK):
            end = min(begin + _BLOCK, len(codes))
            floor = min(self.prices[end])  # no arc has a negative cost
            for turn in range(begin, end):
                self.prices[turn] = [floor] * 4
            for state in STATES:
                self.settle(begin, state)

    def settle(self, turn: int, state: int) -> int:
        """Raise prices along a path from this node until it reaches a settled one; return the node's price."""
        path = [(turn, state)]
        while not self.settled[path[-1][0]][path[-1][1]]:
            at, now = path[-1]
            cost, to = min((cost + self.prices[at + step][then], (at + step, then)) for _, cost, step, then in ARCS[self.codes[at]][now])
            if self.prices[at][now] < cost:
                self.prices[at][now] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for at, now in path:
            self.settled[at][now] = True
        return self.prices[turn][state]

    def trace(self, state: int) -> tuple[str, int]:
        """The first edits by letter among the cheapest ones from ``state``, and the state they lead to."""
        turn, edits = 0, []
        while turn < len(self.codes):
            price = self.settle(turn, state)
            for letter, cost, step, then in ARCS[self.codes[turn]][state]:
                if price == cost + self.prices[turn + step][then] and price == cost + self.settle(turn + step, then):
                    edits.append(letter)
                    turn, state = turn + step, then
                    break
        return "".join(edits), state


def crossing_costs(codes: str) -> list[int]:
    """Cheapest cost of a segment from each state (rows) to each state, one after another."""
    to_user, to_assistant = Lattice(codes, (5, 5, 0, 5)), Lattice(codes, (10, 10, 5, 0))
    gone = COST[DELETE] * len(codes)
    opened = min((TRUNCATED * c.isupper() for c in codes if c in "sS"), default=_NEVER) + gone - COST[DELETE]
    held = {(START, START): gone, (SYSTEM, SYSTEM): gone, (START, SYSTEM): opened}
    return [lattice.settle(0, state) if lattice else held.get((state, to), _NEVER)
            for state in STATES for to, lattice in zip(STATES, (None, None, to_user, to_assistant))]


@lru_cache(maxsize=100_000)
def edits(codes: str, entry: int, closing: tuple[int, ...], last: bool) -> tuple[str, int, list[int | None], list[str | None]]:
    """Edits of a segment, their cost to the conversation's end, and the turns that result.

    A resulting turn is the number of the turn it was (None if inserted) and
    its new role (None if kept). At the end of a conversation (``last``) the
    turns it still lacks are inserted.
    """
    lattice = Lattice(codes, closing)
    audit, state = lattice.trace(entry)
    if last:
        audit += INSERT * (CLOSING[state] // COST[INSERT])
    turns, roles, nth, state = [], [], 0, entry
    for letter in audit:
        if letter == KEEP:
            turns.append(nth)
            roles.append(None)
            state = _KEPT[state, codes[nth].lower()]
        elif letter != DELETE:
            state = _NEXT[state]
            turns.append(None if letter == INSERT else nth)
            roles.append(ROLES[state])
        nth += letter != INSERT
    return audit, lattice.settle(0, entry) if codes else closing[entry], turns, roles


def _chain(segments: DataFrame) -> DataFrame:
    """The state in which each segment of a long conversation begins, and the costs behind it."""
    def cross(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["conv_id", "segment"]].assign(costs=batch["codes"].map(crossing_costs))

    def close(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment")
        behind, closing = list(CLOSING), []
        for costs in reversed(group["costs"].tolist()):
            closing.append(behind)
            behind = [min(costs[4 * state + to] + behind[to] for to in STATES) for state in STATES]
        return group[["conv_id", "segment"]].assign(closing=closing[::-1])

    def leave(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            exits = [[lattice.trace(state)[1] for state in STATES] for lattice in map(Lattice, batch["codes"], batch["closing"])]
            yield batch[["conv_id", "segment", "closing"]].assign(exits=exits)

    def enter(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment")
        state, entries = START, []
        for exits in group["exits"]:
            entries.append(state)
            state = int(exits[state])
        return group[["conv_id", "segment", "closing"]].assign(entry=entries)

    key = f"conv_id {segments.schema['conv_id'].dataType.simpleString()}, segment long"
    costs = segments.select("conv_id", "segment", "codes").mapInPandas(cross, f"{key}, costs array<long>")
    closing = costs.groupBy("conv_id").applyInPandas(close, f"{key}, closing array<long>")
    exits = (segments.select("conv_id", "segment", "codes").join(closing.select("segment", "conv_id", "closing"), ["conv_id", "segment"])
             .mapInPandas(leave, f"{key}, closing array<long>, exits array<int>"))
    return exits.groupBy("conv_id").applyInPandas(enter, f"{key}, closing array<long>, entry int")


def _ordered(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All turns with ``place``, their order in the whole table; and what is wrong with each."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The first characters of a text suffice to deal out turns of the same number; they sort like the text.
    rows = stored(rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 20)).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "turns")
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    first = rows.groupBy("conv_id", F.md5(F.concat_ws("\n", "role", "text"))).agg(F.min("place").alias("place"))
    flagged = rows.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), (said == "").alias("blank"),
                          F.substring(said, -1, 1).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated").otherwise("")
    return rows, flagged.join(first.select("place", F.lit(True).alias("first")), "place", "left").select(
        "conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"), "place", "turn",
        F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x").alias("initial"), fault.alias("fault"))


def _segments(flagged: DataFrame) -> DataFrame:
    """One row per conversation and segment, with its turns' codes and places in order, and its counts."""
    cells = F.array_sort(F.collect_list(F.struct("place", "turn", "initial", "fault")))
    code = lambda c: (F.when(c["fault"].isin("blank", "duplicate"), "-").when(c["fault"] == "truncated", F.upper(c["initial"]))
                      .otherwise(c["initial"]))
    count = lambda fault: F.size(F.filter("cells", lambda c: c["fault"] == fault)).cast("long").alias(fault)
    whole = Window.partitionBy("conv_id")
    before = F.lag(F.element_at("cells", -1)).over(whole.orderBy("segment"))
    pairs = F.zip_with("initials", F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    turns = F.array_distinct(F.array_compact(F.transform("cells", lambda c: c["turn"])))
    return (flagged.groupBy("conv_id", "segment").agg(cells.alias("cells"))
            .withColumn("before", before).withColumn("last", F.col("segment") == F.max("segment").over(whole))
            .withColumn("single", F.min("segment").over(whole) == F.max("segment").over(whole))
            .withColumn("initials", F.concat(F.array_compact(F.array(F.col("before")["initial"])), F.transform("cells", lambda c: c["initial"])))
            .select("conv_id", "segment", "last", "single", F.array_join(F.transform("cells", code), "").alias("codes"),
                    F.transform("cells", lambda c: c["place"]).alias("places"), *map(count, ("blank", "duplicate", "truncated")),
                    F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                    F.array_min(turns).alias("low"), F.array_max(turns).alias("high"),
                    (F.size(turns) - F.coalesce(F.array_contains(turns, F.col("before")["turn"]).cast("int"), F.lit(0))).alias("turns")))


def _edited(segments: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = pa.list_(pa.struct([("nth", pa.int32()), ("role", pa.string())]))
        for batch in batches:
            found = [edits(codes, entry, tuple(closing), last)
                     for codes, entry, closing, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "entry", "closing", "last")))]
            steps = [[{"nth": nth, "role": role} for nth, role in zip(turns, roles)] for _, _, turns, roles in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.int64()), pa.array(steps, step)],
                                             names=[*batch.schema.names, "audit", "cost", "steps"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in segments.schema)
    return segments.mapInArrow(run, f"{fields}, audit string, cost long, steps array<struct<nth: int, role: string>>")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations; returns a report on each and the repaired turns.

    ``turns`` has ``conv_id``, ``turn`` (its number), ``role`` and ``text``;
    other columns are ignored. A conversation's turns are ordered by number,
    those without one first, then by role and text; null roles and texts count
    as empty, and turns without ``conv_id`` form a conversation of their own.
    A turn is blank without any character but white space, else a duplicate if
    the conversation has the same role and text before it, else truncated if
    its text does not end in a full stop, exclamation or question mark. Blank
    and duplicate turns are always deleted.

    The report has a row per conversation: ``conv_id``, ``gaps`` (turn numbers
    missing between the lowest and the highest), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbouring turns
    whose roles may not follow each other), ``cost`` and ``audit``, the
    initials of the edits in order (Delete, Insert, Keep, Rename).
    The repaired turns have ``conv_id``, ``position`` (ascending within the
    conversation), ``role`` and ``text``, empty for an inserted turn.
    """
    rows, flagged = _ordered(turns)
    segments = stored(_segments(flagged), "segments")
    closing = F.array(*[F.lit(c).cast("long") for c in CLOSING])
    single = segments.where("single").withColumns({"closing": closing, "entry": F.lit(START)})
    long = segments.where("not single")
    chained = long.alias("s").join(_chain(long).alias("c"), [
        F.col("s.conv_id").eqNullSafe(F.col("c.conv_id")), F.col("s.segment") == F.col("c.segment")]).select("s.*", "c.closing", "c.entry")
    edited = stored(_edited(single.unionByName(chained)), "edits")

    total = lambda c: F.sum(c).alias(c)
    in_order = lambda c: F.transform(F.array_sort(F.collect_list(F.struct("segment", c))), lambda s: s[c])
    report = edited.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        total("blank"), total("duplicate"), total("truncated"), total("illegal"),
        F.min_by("cost", "segment").alias("cost"), F.array_join(in_order("audit"), "").alias("audit"))

    # A segment has at most four turns for each one it had.
    position = (F.shiftleft("segment", SEGMENT_BITS + 2) + F.col("pos")).alias("position")
    steps = (edited.select("conv_id", "segment", "places", F.posexplode("steps").alias("pos", "step"))
             .select("conv_id", position, F.get("places", F.col("step.nth")).alias("place"), F.col("step.role").alias("new_role")))
    repaired = steps.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of each conversation's turns as ``role:text`` lines joined by a line feed.

    The lines stream through the digest in order, so a conversation of any
    length takes no more memory than a short one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "sha256"]
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()], pa.string())], names=names)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, sha256 string"))
