import random

import numpy as np
import pytest

from keelson.llm.near_copies import Tile, bitmap, near_copies, pair_possible, similar, without_near_copies


def brute_force(docs, shingle, percent):
    """Union-find over all pairs of documents."""
    sets = {}
    for i, text in docs:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[i] = {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_documents(seed):
    """Texts with exact copies, chains of edits around the threshold and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, docs = words(60), []
    for n in (1, 2, 3, 5, 9, 12, 20, 33, 60, 140, 300):
        for _ in range(3):
            text = words(n)
            docs.append(text)
            for _ in range(6):
                text = list(text)
                for _ in range(rng.randint(0, max(1, n // 40))):
                    text[rng.randrange(n)] = rng.choice(vocabulary)
                docs.append(text)
    docs += [passage + words(rng.randint(1, 12)) for _ in range(25)]
    docs += [words(40)] * 5
    texts = [" ".join(d) for d in docs] + [None, "", " \t\n", "W1 W2\x0bW3  w4", "w1 w2 w3 w4\n"]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("shingle", "percent", "seed"), [(3, 90, 1), (5, 80, 2), (1, 70, 3)])
def test_equals_comparison_of_all_pairs(spark, shingle, percent, seed):
    docs = made_up_documents(seed)
    # columns named like the operator's own
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, label string, tile int")
    rows = near_copies(frame, shingle=shingle, percent=percent).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, shingle, percent)


def test_repeated_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(2, "a b c d e f"), (3, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_copies(frame).collect()) == [(1, 2, 1)] * 3 + [(2, 2, 1), (3, 0, 3)]
    assert near_copies(frame.limit(0)).collect() == []


def test_an_id_with_several_texts(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, long), (1, "other words that are no copy of anything"), (2, long + " end"), (2, "few words")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 4, 1), (1, 96, 1), (2, 1, 2), (2, 97, 1)]


def test_large_tile_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("keelson.llm.near_copies.TILE_BYTES", 2000)
    docs = made_up_documents(5)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = near_copies(frame, shingle=1, percent=70).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, 1, 70)


def test_one_document_of_each_group_stays(spark):
    docs = made_up_documents(6)
    frame = spark.createDataFrame([("x", t, i) for i, t in docs] + [("y", "no id", None)], "lang string, text string, doc_id long")
    kept = without_near_copies(frame)
    assert kept.columns == frame.columns
    wanted = {i for i, (_, component) in brute_force(docs, 5, 80).items() if i == component}
    assert {r.doc_id for r in kept.collect()} == wanted | {None}


def test_two_sets_are_judged_without_a_tile():
    random_sets, ruled_out = np.random.default_rng(5), 0
    for size in range(1, 400):
        a = np.unique(random_sets.integers(0, 2**64, size, dtype=np.uint64))
        kept = a[random_sets.random(size) < random_sets.choice([0.3, 0.8, 0.9, 1])]
        b = np.unique(np.append(kept, random_sets.integers(0, 2**64, 1 + size // 20, dtype=np.uint64)))
        sizes, maps = (len(a), len(b)), [bitmap(a), bitmap(b)]
        possible = pair_possible(sizes, tuple(m.tobytes() for m in maps), 80)
        assert possible == (len(Tile((1, 2), (0, 0), sizes, maps, 80).hopeful()) > 0)
        assert possible or not similar(a, b, 80)
        ruled_out += not possible
    assert ruled_out > 50
