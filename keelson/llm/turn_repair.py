"""Repairs the turn structure of conversations with the fewest costly edits.

A sound conversation is empty, or has pairs of a user and an assistant turn behind an optional
system turn.  Each turn becomes a symbol for its role and fault.  What a run of symbols costs is
a small matrix over the states of that pattern; matrices multiply in min-plus algebra, and each
entry carries the edits that reach it.  Runs that many conversations share are found by Re-Pair
(the commonest pair of neighbours becomes a new symbol, again and again), and each new symbol's
matrix is multiplied once for all of them.

Turns are dealt by conversation and turn number, so tasks share a very long conversation, and
its parts meet again as strings of one character a turn."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from keelson.llm.store import written

BLANKS = " \t\n\x0b\f\r"
ORDER = ["conv_id", "turn", "role", "text_hash"]
PART = 4096  # turns in one string
STATES = ("nothing yet", "system", "user", "complete")
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_END = (0, 3)
RIGHT_NEIGHBOURS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs

Rope = tuple  # of strings and ropes; joining two costs the same at any length
Entry = tuple[int, Rope]  # cost and edits
Matrix = dict[tuple[int, int], Entry]


def flat(rope: Rope) -> str:
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left.extend(reversed(part))
    return "".join(out)


def better(new: Entry, old: Entry | None) -> bool:
    """Cheaper edits win, then those that come first in the order of their initials."""
    return old is None or new[0] < old[0] or new[0] == old[0] and flat(new[1]) < flat(old[1])


def best(entries: Iterator[tuple[tuple[int, int], Entry]]) -> Matrix:
    out: Matrix = {}
    for place, entry in entries:
        if better(entry, out.get(place)):
            out[place] = entry
    return out


def times(x: Matrix, y: Matrix) -> Matrix:
    return best(((i, j), (c + d, (e, f))) for (i, k), (c, e) in x.items() for (m, j), (d, f) in y.items() if k == m)


def wanted_role(state: int) -> str:
    """The role that an inserted or renamed turn gets."""
    return "assistant" if state == 2 else "user"


def inserts() -> Matrix:
    """Any number of inserted turns; more than it takes to reach a state never pay."""
    one = {(i, NEXT[i, wanted_role(i)[0]]): (INSERT, ("I",)) for i in range(len(STATES))}
    none = {(i, i): (0, ("",)) for i in range(len(STATES))}
    step = best([*none.items(), *one.items()])
    return times(times(step, step), step)


def symbol_matrix(role: str, fault: str) -> Matrix:
    """Insert turns if need be, then keep, rename or delete the turn itself."""
    edits = [((i, i), (DELETE, ("D",))) for i in range(len(STATES))]
    if fault not in "bd":
        extra = TRUNCATED * (fault == "t")
        edits += [((i, NEXT[i, wanted_role(i)[0]]), (REROLE + extra, ("R",))) for i in range(len(STATES))]
        edits += [((i, j), (extra, ("K",))) for (i, name), j in NEXT.items() if name == role]
    return times(inserts(), best(edits))


def re_pair(runs: np.ndarray, first_new: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """``runs`` (separated by -1) with the commonest neighbours replaced until none occurs
    twice, and the pair that each new symbol stands for."""
    rules: list[tuple[int, int]] = []
    while len(runs) > 1:
        left, right = runs[:-1].astype(np.int64), runs[1:]
        able = np.flatnonzero((left >= 0) & (right >= 0))
        pairs, counts = np.unique(left[able] << 32 | right[able], return_counts=True)
        if not len(counts) or counts.max() < 2:
            break
        pair = int(pairs[counts.argmax()])
        a, b = pair >> 32, pair & 0xFFFFFFFF
        at = np.flatnonzero((left == a) & (right == b))
        if a == b:  # in a run of equal symbols every other pair counts
            start = np.concatenate([[True], np.diff(at) > 1])
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))) % 2 == 0]
        runs = runs.copy()
        runs[at] = first_new + len(rules)
        runs = np.delete(runs, at + 1)
        rules.append((a, b))
    return runs, rules


def cheapest_edits(turns: list[str]) -> list[tuple[int, str]]:
    """Cost and edit initials for each string of turns, two characters each: role and fault."""
    shapes = sorted(set(turns))
    symbols = sorted({s[i:i + 2] for s in shapes for i in range(0, len(s), 2)})
    number = {s: n for n, s in enumerate(symbols)}
    runs, rules = re_pair(np.array([n for s in shapes for n in (*(number[s[i:i + 2]] for i in range(0, len(s), 2)), -1)],
                                   np.int64), len(symbols))
    matrices = [symbol_matrix(*s) for s in symbols]
    for a, b in rules:
        matrices.append(times(matrices[a], matrices[b]))
    found, at, last = {}, 0, inserts()
    for shape, end in zip(shapes, np.flatnonzero(runs == -1).tolist()):
        state: Matrix = {(0, 0): (0, ("",))}
        for n in runs[at:end].tolist():
            state = times(state, matrices[n])
        ends = best(((0, 0), entry) for (_, j), entry in times(state, last).items() if j in SOUND_END)
        found[shape], at = (ends[0, 0][0], flat(ends[0, 0][1])), end + 1
    return [found[s] for s in turns]


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, text_hash): ``fault`` is b for a blank text, d for a
    role and text that occurred before, t for a text without a closing mark, else a hyphen.

    A null role or text counts as one blank; other columns are left out.  Rows with equal turn
    numbers follow their role and a hash of their text."""
    own = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    end = F.rtrim("text", F.lit(BLANKS))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return own.withColumn("seen", seen).select(
        "conv_id", "turn", "role", "text",
        F.when(end == "", "b").when(F.col("seen"), "d").when(~F.right(end, F.lit(1)).isin(*".!?"), "t").otherwise("-")
        .alias("fault"), F.xxhash64("text").alias("text_hash"))


def turn_strings(marked: DataFrame) -> DataFrame:
    """(conv_id, parts): each conversation's turns in order as strings of at most PART turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number = object(), 0
        for batch in batches:
            ids, held = batch.column("conv_id").to_pylist(), ["".join(x) for x in zip(*(
                batch.column(c).to_pylist() for c in ("initial", "fault")))]
            cuts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
            cuts = [j for i, end in zip(cuts, [*cuts[1:], len(ids)]) for j in range(i, end, PART)]
            numbers = []
            for i in cuts:
                number = number + 1 if ids[i] == last else 0
                last = ids[i]
                numbers.append(number)
            first = [batch.column("place").to_pylist()[i] for i in cuts] if cuts else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(cuts, pa.int32())), pa.array(first, pa.int32()),
                 pa.array(numbers, pa.int32()), pa.array(["".join(held[i:j]) for i, j in zip(cuts, [*cuts[1:], len(ids)])])],
                ["conv_id", "place", "number", "turns"])

    kind = marked.schema["conv_id"].dataType.simpleString()
    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("?")
    ordered = (marked.select(*ORDER, initial.alias("initial"), "fault")
               .repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))
    return (ordered.select("conv_id", F.spark_partition_id().alias("place"), "initial", "fault")
            .mapInArrow(run, f"conv_id {kind}, place int, number int, turns string")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "number", "turns"))).alias("parts"))
            .select("conv_id", F.col("parts.turns").alias("parts")))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """(conv_id, illegal, cost, audit) for the conversations of ``with_faults``.

    ``illegal`` counts neighbours whose roles can't follow each other.  ``audit`` has the initial
    of each edit in order: keep, rename the role, delete, insert an empty turn.  Of equally cheap
    edits those first in ASCII order are taken."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(a, 2000) for a in range(0, batch.num_rows, 2000)):
                turns = some.column("turns").to_pylist()
                costs, audits = zip(*cheapest_edits(turns))
                illegal = [sum(a + b not in RIGHT_NEIGHBOURS for a, b in zip(s[::2], s[2::2])) for s in turns]
                yield pa.RecordBatch.from_arrays([some.column("conv_id"), pa.array(illegal, pa.int64()),
                                                  pa.array(costs, pa.int64()), pa.array(audits)],
                                                 ["conv_id", "illegal", "cost", "audit"])

    kind = marked.schema["conv_id"].dataType.simpleString()
    return (turn_strings(marked).select("conv_id", F.array_join("parts", "").alias("turns"))
            .mapInArrow(run, f"conv_id {kind}, illegal long, cost long, audit string"))


def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, role, text) of the repaired turns, and (conv_id, None, None) at the start of
    each conversation, from rows (conv_id, audit, role, text) with the audit in a row before the turns."""
    def inserted(conv, edits, at, state):
        while edits[at:at + 1] == "I":
            yield conv, wanted_role(state), ""
            state, at = NEXT[state, wanted_role(state)[0]], at + 1
        return at, state

    for conv, audit, role, text in rows:
        if audit is not None:
            edits, at, state = audit, 0, 0
            yield conv, None, None
        else:
            if edits[at] != "D":
                role = role if edits[at] == "K" else wanted_role(state)
                state = NEXT[state, role[0]]
                yield conv, role, text
            at += 1
        at, state = yield from inserted(conv, edits, at, state)


def stream_repairs(marked: DataFrame, plans: DataFrame, work: Callable, schema: str) -> DataFrame:
    """What ``work`` makes of the ``repaired`` turns of each task, which pass one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(repaired(row for batch in batches for a in range(0, batch.num_rows, 1000)
                                 for row in zip(*(c.to_pylist() for c in batch.slice(a, 1000).columns))))

    plan = plans.select("conv_id", "audit").withColumns(
        {c: F.lit(None).cast(marked.schema[c].dataType) for c in ORDER[1:] + ["text"]})
    both = plan.unionByName(marked.select(*ORDER, "text").withColumn("audit", F.lit(None).cast("string")))
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
            .select("conv_id", "audit", "role", "text").mapInArrow(run, schema))


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the conversations after their repair, turns numbered from 0."""
    id_type = marked.schema["conv_id"].dataType

    def work(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, turn = [], 0
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*held), (to_arrow_type(id_type), pa.int64(), pa.string(), pa.string()))],
            ["conv_id", "turn", "role", "text"])
        for conv, role, text in rows:
            if role is None:
                turn = 0
                continue
            held.append((conv, turn, role, text))
            turn += 1
            if len(held) == 1000:
                yield pack()
                held = []
        if held:
            yield pack()

    return stream_repairs(marked, plans, work, f"conv_id {id_type.simpleString()}, turn long, role string, text string")


def repair_digests(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each repaired conversation, written as lines
    "role:text".  A conversation passes its task turn by turn and is never held whole."""
    id_type = marked.schema["conv_id"].dataType

    def work(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, digest, between = [], None, b""
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in held], to_arrow_type(id_type)), pa.array([d.hexdigest() for _, d in held])],
            ["conv_id", "repaired_sha256"])
        for conv, role, text in rows:
            if role is None:
                if len(held) >= 1000:
                    yield pack()
                    held = []
                digest, between = hashlib.sha256(), b""
                held.append((conv, digest))
            else:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if held:
            yield pack()

    return stream_repairs(marked, plans, work, f"conv_id {id_type.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the result for each conversation in ``turns``.

    ``gaps`` counts turn numbers missing between the least and the greatest one.  Repeated rows
    are duplicates of the first one; an empty table gives no rows."""
    marked = written(with_faults(turns), "turn-faults")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    plans = written(plan_repairs(marked), "turn-repairs")
    join = lambda x, y: x.join(y.withColumnRenamed("conv_id", "other"), F.col("conv_id").eqNullSafe(F.col("other"))).drop("other")
    return join(join(faults, plans), repair_digests(marked, plans)).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
