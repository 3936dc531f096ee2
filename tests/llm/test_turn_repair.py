import hashlib
import itertools
import random

from keelson.llm.turn_repair import cheapest_edits, plan_repairs, repair_report, repaired_turns, with_faults


def roles_after(turns, audit):
    """The role initials after the edits, and their cost; None if the edits don't fit."""
    out, cost, at = "", 0, 0
    for edit in audit:
        if edit != "I":
            role, fault = turns[at]
            at += 1
        if edit == "D":
            cost += 4
            continue
        if edit != "I" and fault in "bd":
            return None
        cost += 0 if edit == "K" else 3
        cost += 3 if edit != "I" and fault == "t" else 0
        out += role if edit == "K" else "a" if out[-1:] == "u" else "u"
    pairs = out.removeprefix("s")
    sound = not out or pairs and pairs == "ua" * (len(pairs) // 2)
    return (cost, audit) if sound else None


def brute_force(turns):
    """All edit strings with at most two turns inserted at each place."""
    places = [["I" * n + e for n in range(3) for e in "KRD"] for _ in turns] + [["", "I", "II"]]
    return min(filter(None, (roles_after(turns, "".join(x)) for x in itertools.product(*places))))


def test_equals_trying_all_edits():
    rng = random.Random(2)
    cases = [[rng.choice("suua?") + rng.choice("---tbd") for _ in range(rng.randint(0, 4))] for _ in range(150)]
    assert cheapest_edits(["".join(c) for c in cases]) == [brute_force(c) for c in cases]


def test_shared_runs_change_nothing():
    rng = random.Random(3)
    long = ["".join(rng.choice(["u-a-", "u-", "a-", "ut", "s-", "?b"]) for _ in range(n)) for n in (3, 50, 400, 400)]
    apart = [cheapest_edits([s])[0] for s in long]
    assert cheapest_edits(long + long[::-1] + ["u-" * 999]) == apart + apart[::-1] + cheapest_edits(["u-" * 999])
    for turns, (cost, audit) in zip(long, apart):
        assert roles_after([turns[i:i + 2] for i in range(0, len(turns), 2)], audit) == (cost, audit)


# Chat turns made up for the test.
TURNS = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"),
         (2, None, None, None), (2, 3, "tool", "x?"), (3, 0, "system", "Be kind. \n"), (None, 0, "user", "a."),
         (None, 1, "assistant", "b?"), (4, 0, "user", "long text. " * 50_000)]


def test_odd_rows(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 1, 0 + 1, 8, "KKDD", sha("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 0, 1, 8, "DD", sha()),
        3: (0, 0, 0, 0, 0, 4, "D", sha()),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:a.", "assistant:b?")),
        4: (0, 0, 0, 0, 0, 3, "KI", sha("user:" + "long text. " * 50_000, "assistant:"))}
    assert repair_report(turns.limit(0)).collect() == []


def test_one_long_conversation_over_many_tasks(spark):
    turns = spark.range(30_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                           "if(id % 1000 = 3, ' ', id || '.') as text")
    marked = with_faults(turns)
    plans = plan_repairs(marked)
    plan, = plans.collect()
    fixed = repaired_turns(marked, plans).orderBy("turn").collect()
    assert plan.illegal == 0 and 90 <= plan.cost <= 30 * 7 and len(plan.audit) >= 30_000
    assert [r.role for r in fixed] == ["user", "assistant"] * (len(fixed) // 2)
    assert [r.turn for r in fixed] == list(range(len(fixed)))
