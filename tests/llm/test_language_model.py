import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from keelson.llm import language_model as lm


def words(text):
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), None]


def test_plain_counts_and_held_out_gain(spark, sf01):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    seen = Counter(w for i, t in docs.items() if not out[i] for w in words(t))
    total = sum(seen.values())
    rows = lm.document_probabilities(spark, sf01).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = words(docs[r.doc_id])
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            out[r.doc_id], len(own), sum(seen[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
    gain = [r.score - r.base_score for r in rows if r.held_out]
    assert sum(gain) > 0 and np.mean([g > 0 for g in gain]) > 0.8


def test_every_word_is_a_context_with_probabilities_that_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(lm, "DISHES", 8)  # so that most words and pairs are rare
    monkeypatch.setattr(lm, "PAIRS", 8)
    rng = random.Random(2)
    # made up for the test: each rare word a<i> is always followed by its own b<i>
    texts = [" ".join(f"a{i} b{i} {rng.choice('xyz')}" for i in rng.choices(range(60), k=20)) for _ in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = lm.fit_language_model(docs)
    pairs, words, parent, less = lm.seat_all(lm.pair_counts(docs, model.shortlist))
    words = {r.word: r for r in words.collect()}
    before = {w: parent.of(np.array([r.sent]))[0] for w, r in words.items()}
    assert len(words) == 124 and sum(before.values()) + parent.unseen == pytest.approx(1)
    seen, total = Counter(), Counter()
    for r in pairs.collect():
        seen[r.context] += r["count"] - less * r.tables
        total[r.context] += r["count"]
    assert seen.keys() == words.keys()
    for w, r in words.items():
        assert r["count"] == total[w] and seen[w] + less * r.opened == pytest.approx(total[w])
    asked = spark.createDataFrame([(1, "a7 b7"), (2, "a7 b8"), (3, "a8 b8"), (4, "a8 b7")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(asked, model).collect()}
    assert got[1] + got[3] > got[2] + got[4] + 2


def test_probabilities_by_count_sum_to_one():
    counts, kinds = np.array([1, 2, 7, 100]), np.array([50, 20, 5, 1])
    known, unseen = lm.rare_probabilities(counts, kinds)
    assert (known * kinds).sum() + unseen == pytest.approx(1) and (np.diff(known) > 0).all()


def test_odd_rows_and_learned_order(spark, monkeypatch):
    monkeypatch.setattr(lm, "DISHES", 8)  # so that most words are rare
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice(("the cat sat", "a dog ran", f"x{rng.randrange(40)} y")) for _ in range(30))
    frame = spark.createDataFrame([(i, text(), 1) for i in range(300)], "doc_id long, text string, word int")
    model = lm.fit_language_model(frame)
    odd = [(1, "the cat sat", 1), (2, "cat the sat", 1), (3, None, 1), (4, "", 1), (4, "", 1), (5, "unseen " * 100_000, 1)]
    rows = lm.score_texts(spark.createDataFrame(odd, frame.schema), model).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 6 and got[3].n_tokens == got[4].n_tokens == 1 and got[3].score == got[4].score
    assert got[1].score > got[2].score
    assert (got[5].n_tokens, got[5].n_known) == (100_001, 1)
    empty = lm.fit_language_model(frame.limit(0))
    assert lm.score_texts(frame.limit(3), empty).count() == 3
    assert lm.score_texts(frame.limit(0), model).collect() == []


def test_pairs_are_moved_in_few_rows(spark):
    rng = random.Random(3)
    # made up for the test
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(500)) for _ in range(40)]
    seen = Counter(p for t in texts for p in zip([None, *words(t)], words(t)))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = lm.fit_language_model(docs)
    blocks = lm.pair_counts(docs, model.shortlist).collect()
    assert len(seen) > 5000 and len(blocks) < 100 and sum(b["size"] for b in blocks) == len(seen)
    assert sum(b["size"] for b in blocks if b.again) == sum(n > 1 for n in seen.values())
    assert sum(len(b.data) for b in blocks) < 8 * len(seen)
