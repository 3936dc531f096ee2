import random

from keelson.llm.preferences import preference_examples

SCHEMA = "pair_id long, side string, turn int, role string, text string, chosen string"


def example(chosen, rejected):
    """The same in plain Python, from lists of (role, text)."""
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    show = lambda turns: "".join(f"<|{r}|>\n{t}\n<|end|>\n" for r, t in turns)
    learned = lambda turns: [t + "\n<|end|>\n" for r, t in turns if r == "assistant"]
    return n, show(chosen[:n]), show(chosen[n:]), learned(chosen[n:]), show(rejected[n:]), learned(rejected[n:])


def test_equals_plain_python(spark):
    rng, rows, wanted = random.Random(2), [], {}
    for i in range(200):  # chat turns made up for the test
        sides = {}
        common = [(rng.choice(("user", "assistant", "system")), rng.choice(("hé", "", "a b\n"))) for _ in range(rng.randint(0, 4))]
        for side in ("chosen", "rejected"):
            sides[side] = common + [(rng.choice(("user", "assistant")), rng.choice("xyz")) for _ in range(rng.randint(0, 3))]
            rows += [(i, side, k, r, t or (None if k % 2 else ""), "c") for k, (r, t) in enumerate(sides[side])]
        if sides["chosen"] or sides["rejected"]:
            wanted[i] = example(**sides)
    rows += rows[:50] + [(None, "chosen", 0, "user", "x", ""), (5000, None, 0, "user", "x", ""), (5001, "chosen", None, "user", "x", "")]
    rng.shuffle(rows)
    cut = lambda text, mask: [text[s.start:s.start + s.length] for s in mask]
    frame = preference_examples(spark.createDataFrame(rows, SCHEMA))
    got = {r.pair_id: (r.shared_turns, r.prompt, r.chosen_completion, cut(r.chosen_completion, r.chosen_mask),
                       r.rejected_completion, cut(r.rejected_completion, r.rejected_mask)) for r in frame.collect()}
    assert got == wanted
    assert "Python" not in frame._jdf.queryExecution().toString()
    assert preference_examples(spark.createDataFrame([], SCHEMA)).collect() == []
