import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from keelson.llm.token_alignment import Aligner, Vocabularies, align_tokens, alignment_digests, document_alignment
from keelson.llm.word_ids import default_vocabulary, word_ids


@pytest.fixture(scope="module")
def words():
    with open(default_vocabulary(), encoding="utf-8") as a, \
            open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as b:
        return Vocabularies(a.read(), b.read())


def spans(ids, names):
    end, out = 0, []
    for i in ids:
        out.append((end, end + len(names[i]), i))
        end = out[-1][1]
    return out


def expected(texts, words):
    """Each text's row by comparing all pairs of tokens, without windows."""
    a_names, b_names = words.a_bytes(), words.b_bytes()
    library, model = word_ids(words.a, plain=True).library, words.b_model()
    found = []
    for text in texts:
        if not text:
            found.append(([], [], [], []))
            continue
        a = spans(library.encode(" " + text, add_special_tokens=False).ids, a_names)
        b = spans(model.encode(text), b_names)
        if b"".join(b_names[i] for *_, i in b) != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [[",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in (a, b)]
                  for low, high in zip([0, *ends], ends)]
        links = [(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)]
        found.append((a, b, ["|".join(g) for g in groups], links))
    counts = Counter(link for *_, links in found for link in links)
    top = Counter()
    for (_, j), n in counts.items():
        top[j] = max(top[j], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == top[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for a, b, groups, links in found]


def test_equals_comparing_all_pairs(spark, words):
    rng = random.Random(4)
    parts = ["the", " of", "Bc", " ", "  ", "\n", "é", "漢字", "'s", " 12", "?", "▁", "<s>", "<|endoftext|>", "🙂", " running"]
    texts = [None, "", " ", "\x00", "word", "word"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, links string")
    got = [tuple(r)[1:] for r in sorted(alignment_digests(docs, words).collect())]
    assert got == expected(texts, words)
    assert alignment_digests(docs.limit(0), words).collect() == []


def test_cuts_beside_all_kinds_of_blanks(spark, words):
    rng = random.Random(5)
    parts = [" ", "  ", "\t", "\n", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "?", "!?", "a", "the", "7", "漢", "\x1f?"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [tuple(r)[1:] for r in sorted(alignment_digests(docs, words).collect())] == expected(texts, words)


def test_repeated_words_are_encoded_once(words):
    aligner, asked = Aligner(words), []
    encode = aligner.a
    aligner.a = lambda text: asked.append(text) or encode(text)
    for _ in range(2):
        aligner(pa.array(["the cat saw the cat", "the cat", None]))
    assert sorted(asked) == [" cat", " saw", " the"]


def test_groups_and_other_columns_stay(spark, words):
    docs = spark.createDataFrame([("tokenization matters" * 30_000, 1), ("", None)], "text string, alignment int")
    long, empty = align_tokens(docs, words, new="tokens").collect()
    assert (long.alignment, empty.alignment) == (1, None) and empty.tokens.groups == ""
    ids = [[int(i) for g in long.tokens.groups.split(";") for i in g.split("|")[side].split(",")] for side in (0, 1)]
    assert [len(x) for x in ids] == [long.tokens.n_a, long.tokens.n_b]
    spelled = [b"".join(map(names.__getitem__, own)) for names, own in zip((words.a_bytes(), words.b_bytes()), ids)]
    assert spelled == [(" " + long.text).encode()] * 2


def test_pairs_looked_up_in_pieces(spark, words, sf01, monkeypatch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").filter("length(text) < 2000").limit(40)
    whole = sorted(map(tuple, alignment_digests(docs, words).collect()))
    monkeypatch.setattr("keelson.llm.token_alignment.PAIRS", 100)
    assert sorted(map(tuple, alignment_digests(docs, words).collect())) == whole


def test_all_documents(spark, sf01, words):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = document_alignment(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    library, model = word_ids(words.a, plain=True).library, words.b_model()
    for r in rows:
        if r.n_a:
            assert (r.n_a, r.n_b) == (len(library.encode(" " + docs[r.doc_id]).ids), len(model.encode(docs[r.doc_id])))
            assert r.n_groups <= min(r.n_a, r.n_b) and r.n_links == r.n_a + r.n_b - r.n_groups and 0 < r.n_best <= r.n_links
