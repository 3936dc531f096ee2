import random

import numpy as np
import pyarrow as pa

from keelson.llm.toxicity import document_toxicity, fit_toxicity, held_out, score_toxicity
from keelson.llm.words import word_beginnings


def made_up_rows(n, seed):
    """Random words in two alphabets of syllables; every fifth text has words with a bad
    stem of its language.  All invented for the test."""
    rng = random.Random(seed)
    kinds = {"aa": ("ti", "on", "er", "ha", "st"), "bb": ("lé", "oup", "qua", "ni", "vor")}
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(kinds))
        word = lambda: "".join(rng.choice(kinds[lang]) for _ in range(rng.randint(1, 4)))
        words = [word() for _ in range(rng.randint(5, 120))]
        toxic = int(i % 5 == 0)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), {"aa": "zogru", "bb": "Wkkip"}[lang] + word() + ",")
        rows.append((i, " ".join(words), lang, toxic))
    return rows


def test_held_out_texts_and_odd_rows(spark):
    rows = made_up_rows(900, 1)
    docs = spark.createDataFrame([r[:3] + ("x",) for r in rows], "doc_id long, text string, lang string, rest string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(1, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    network = fit_toxicity(docs, labels, ~held_out())
    fresh = made_up_rows(400, 2)
    odd = [(1000, None, "aa", "x"), (1001, "", None, None), (1002, "tion erha " * 50_000, "aa", "x")]
    scored = score_toxicity(spark.createDataFrame([r[:3] + ("x",) for r in fresh] + odd, docs.schema), network)
    assert scored.columns == ["doc_id", "text", "lang", "rest", "score"]
    got = {r.doc_id: r for r in scored.collect()}
    right = np.mean([(got[i].score >= 0.5) == bool(toxic) for i, _, _, toxic in fresh])
    assert right > 0.97
    assert got[1000].text is None and got[1000].score == got[1001].score < 0.5
    assert 0 <= got[1002].score < 0.5


def test_all_of_a_run_of_letters_is_read():
    def read(text):
        rows, firsts = word_beginnings(pa.array(["x", text, None, "y"]), (3, 8))
        assert firsts[1] == 1 and firsts[2] == firsts[3] == len(rows) - 1
        return {tuple(r) for r in rows[1:-1].tolist()}

    assert read("Donaudampfschiff") != read("Donaudampfer") and len(read("Donaudampfschiff")) == 1
    # an insult and a long sentence, both made up for the test
    long = "今日は天気がいいので" * 50
    for said in ("馬鹿者", "abcdefghijklm"):
        assert read(said) <= read(long + said) and not read(said) & read(long)
    assert len(read("caf\u00e9s d\u2019Orsay ti\u1ebfng")) == 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, labels)).first().score < 0.5
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).collect() == []


def test_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = document_toxicity(spark, root).collect()
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == t for p, t in judged]) > 0.96
    assert sum(p and t for p, t in judged) > 0.8 * sum(t for _, t in judged)


def test_every_labelled_text_teaches(spark, monkeypatch):
    """A bad word (made up for the test) that only very long texts have is learned too."""
    rows = made_up_rows(1200, 3)
    docs = [r[:3] for r in rows] + [(5000 + i, "tion erha " * 2100 + "blarg" * (i % 2), "aa") for i in range(60)]
    labels = [(r[0], r[3]) for r in rows] + [(5000 + i, i % 2) for i in range(60)]
    monkeypatch.setattr("keelson.llm.toxicity.SLICE", 400)
    network = fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                           spark.createDataFrame(labels, "doc_id long, toxic int"))
    said = network.scores(pa.array(["tion erha blarg", "tion erha tion", *[r[1] for r in made_up_rows(200, 4)]]))
    assert said[0] >= 0.5 > said[1]
    assert np.mean((said[2:] >= 0.5) == [r[3] for r in made_up_rows(200, 4)]) > 0.97
