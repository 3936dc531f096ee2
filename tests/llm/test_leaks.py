import random
import re

import numpy as np

from keelson.llm.leaks import document_leaks, mark_leaks


def plain_search(docs, items):
    """Edit distance of every item to all parts of all texts."""
    fold = lambda text: np.frombuffer(" ".join(re.findall(r"[^\W_]+", text.lower())).encode(), np.uint8).astype(int)
    gap = np.full(100, -1)  # wider than any allowed number of edits
    texts = [np.concatenate([fold(text), gap]) for _, text in docs]
    whole, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
    steps, found = np.arange(len(whole) + 1), {n: set() for n, _ in docs}
    for i, text in items:
        item, cost = fold(text), np.zeros(len(whole) + 1, int)
        for letter in item:
            new = cost + 1
            new[1:] = np.minimum(new[1:], cost[:-1] + (whole != letter))
            cost = np.minimum.accumulate(new - steps) + steps
        most = min(int(0.08 * len(item)), (len(item) - 15) // 8)
        for t in set(np.searchsorted(ends, np.flatnonzero(cost[1:] <= most), "right").tolist()):
            found[docs[t][0]].add(i)
    return found


def test_numbers_and_short_items(spark):
    # made-up exercises
    sum_up = "A train leaves at 12 and covers {} miles in {} hours; how fast was it going on its way to the coast?"
    items = [(1, "12 * 7 = 84"), (2, "cat"), (3, sum_up.format(340, 5)), (4, "ab"), (5, "7")]
    texts = ["12 * 7 = 84", "we know 12*7=84.", "12 * 7 = 845", "The CAT sat, cat!", "concatenate", sum_up.format(340, 5),
             sum_up.format(75, 31), "so: " + sum_up.format(340, 5).replace("train", "trains"), "ab 7", "12 7", "84", "ca", "t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: [(x.item_id, x.start, x.length, x.edits) for x in r.leaks]
             for r in mark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    whole = len(sum_up.format(340, 5)) - 1
    assert {n: own for n, own in found.items() if own} == {
        0: [(1, 0, 11, 0)], 1: [(1, 8, 7, 0)], 3: [(2, 4, 3, 0), (2, 13, 3, 0)], 5: [(3, 0, whole, 0)], 7: [(3, 4, whole + 1, 1)]}


def test_edited_items_are_found_and_others_left_alone(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(("ti", "on", "er", "ha", "é")) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(rng.randint(12, 60))) for i in range(30)] + [(90, None), (91, ""), (92, "a b"), (None, prose(20))]
    docs, wanted = [], {}
    for n in range(240):
        text, own = prose(rng.randint(0, 80)), set()
        for i, item in rng.sample(items[:30], rng.randint(0, 2)):
            letters = list(item)
            edits = rng.choice((0, 0, len(item) // 20, len(item) // 3))
            for _ in range(edits):  # made-up changes
                k = rng.randrange(len(letters))
                letters[k] = rng.choice(("", "x", letters[k] + "y"))
            text += f"\n{''.join(letters).upper() if n % 7 == 0 and item.isascii() else ''.join(letters)}. " + prose(rng.randint(0, 40))
            if edits <= len(item) // 20:
                own.add(i)
        docs.append((n, text, 0))
        wanted[n] = own
    docs += [(900, None, 0), (901, "", 0), (902, items[3][1] + " / " + items[3][1], 0), (903, prose(200_000) + items[5][1], 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    marked = mark_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert marked.columns == ["doc_id", "text", "item_id", "leaks"]
    rows = {r.doc_id: r for r in marked.collect()}
    assert {n: {x.item_id for x in rows[n].leaks} for n in wanted} == wanted
    assert rows[900].leaks == rows[901].leaks == []
    assert [x.item_id for x in rows[902].leaks] == [3, 3]
    (last,) = rows[903].leaks
    assert rows[903].text[last.start:last.start + last.length] == items[5][1] and last.edits == 0
    assert {n: {x.item_id for x in rows[n].leaks} for n in wanted} == plain_search([d[:2] for d in docs[:240]], items[:30])
    assert mark_leaks(frame.limit(0), spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_documents_equal_a_plain_search(spark, sf01):
    fold = lambda t: " ".join(re.findall(r"[^\W_]+", t.lower()))
    items = {r.item_id: fold(r.text) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()}
    docs = {r.doc_id: fold(r.text or "") for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    verbatim = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id): r.edits for r in document_leaks(spark, sf01).collect()}
    assert verbatim and verbatim <= set(found)
    assert all(edits for pair, edits in found.items() if pair not in verbatim)
