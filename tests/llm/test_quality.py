import random

import numpy as np

from keelson.llm.quality import fit_grades, grade_texts


def made_up_rows(n, seed):
    """Invented texts of three grades: shouted, with odd marks, and plain."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(("ti", "on", "er", "ha")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(8, 90))]
        grade = i % 3
        if grade == 0:
            words = [w.upper() + "!!" for w in words]
        elif grade == 1:
            words = [w + rng.choice(("", "", "##")) for w in words]
        rows.append((i, " ".join(words), grade))
    return rows


def test_order_of_held_out_grades_and_odd_rows(spark):
    schema = "doc_id long, text string, expected int"
    rows = made_up_rows(600, 1)
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (1, None), (3, 0)], "doc_id long, grade int")
    model = fit_grades(spark.createDataFrame(rows, schema), ratings)
    fresh = made_up_rows(300, 2)
    graded = grade_texts(spark.createDataFrame(fresh + [(900, None, 0), (901, "", 0), (902, "ti on " * 90_000, 0)], schema), model, 2)
    assert graded.columns == ["doc_id", "text", "expected", "expected_grade", "tail_probability", "selected"]
    got = {r.doc_id: r for r in graded.collect()}
    assert np.mean([round(got[i].expected_grade) == g for i, _, g in fresh]) > 0.95
    assert np.mean([got[i].selected == (g == 2) for i, _, g in fresh]) > 0.95
    assert got[900].expected_grade == got[901].expected_grade


def test_nothing_rated(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert grade_texts(docs, model).first().tail_probability == 0.5
    assert grade_texts(docs.limit(0), model).collect() == []


def test_whole_words_and_texts_without_blanks_are_read(spark):
    rng = random.Random(4)
    # made up for the test: grades differ only in how long words end, or deep inside a run of letters
    word = lambda grade: "inter" + ("national" if grade else "mediate")
    wide = lambda grade: "".join(rng.choice("天地人山水火") for _ in range(40)) + ("金木土" if grade else "木土金") + "日月" * 5
    rows = [(i, make(i % 2), i % 2) for i in range(400) for make in ((lambda g: " ".join([word(g), "x", "yz"][:rng.randint(1, 3)])),
                                                                     wide)[i // 2 % 2:i // 2 % 2 + 1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_grades(docs.filter("doc_id < 300"), docs.select("doc_id", "grade").filter("doc_id < 300"))
    got = grade_texts(docs.filter("doc_id >= 300"), model).collect()
    assert np.mean([r.selected == (r.grade == 1) for r in got]) > 0.95
